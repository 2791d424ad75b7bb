SELECT
    sa4_code, charging_location_count, resident_population, existing_charging_location_count,
    existing_dc_location_count, locations_per_10000_residents, dc_locations_per_10000_residents
FROM per_capita_coverage
JOIN region_summary USING (sa4_code)
