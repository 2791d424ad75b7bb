WITH members AS (
    SELECT
        sa4_code, resident_population,
        unnest(['state', 'parent', 'region']) AS geo_level,
        unnest(['1', gcc_code, sa4_code]) AS geo_code
    FROM region_summary
    JOIN crosswalk_population USING (sa4_code)
), residents AS (
    SELECT geo_level, geo_code, sum(resident_population)::BIGINT AS people FROM members GROUP BY geo_level, geo_code
), combinations AS (
    SELECT *, unnest(['ALL', 'Vorregrid']) AS operator_selection
    FROM (SELECT *, unnest(['AC', 'DC', 'Unknown', 'ALL']) AS type_selection FROM residents)
), records AS (
    SELECT
        combinations.*, charger_type,
        NOT is_upcoming
            AND type_selection IN ('ALL', charger_type_display)
            AND operator_selection IN ('ALL', operator_standardised) AS chosen
    FROM combinations
    JOIN members USING (geo_level, geo_code)
    JOIN enriched USING (sa4_code)
)
SELECT
    geo_level, geo_code, type_selection, operator_selection,
    people AS resident_population,
    count(*) FILTER (chosen) AS existing_locations,
    count(*) FILTER (chosen AND charger_type = 'DC') AS existing_dc_locations,
    10000 * existing_locations / people AS existing_per_10k,
    10000 * existing_dc_locations / people AS existing_dc_per_10k
FROM records
GROUP BY geo_level, geo_code, type_selection, operator_selection, people
