SELECT
    sa4_code, sa4_name, gcc_name, resident_population,
    2025::BIGINT AS population_year,
    count(*) FILTER (NOT is_upcoming) AS existing_charging_location_count,
    count(*) FILTER (NOT is_upcoming AND charger_type = 'DC') AS existing_dc_location_count,
    10000 * existing_charging_location_count / resident_population AS locations_per_10000_residents,
    10000 * existing_dc_location_count / resident_population AS dc_locations_per_10000_residents
FROM enriched
JOIN crosswalk_population USING (sa4_code)
GROUP BY sa4_code, sa4_name, gcc_name, resident_population
