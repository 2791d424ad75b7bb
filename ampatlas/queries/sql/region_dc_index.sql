WITH regions AS (
    SELECT
        sa4_code,
        coalesce(existing_charging_location_count, 0) AS existing_locations,
        coalesce(existing_dc_location_count, 0) AS dc_locations,
        people.resident_population,
        dc_locations / nullif(existing_locations, 0) AS dc_share,
        10000 * dc_locations / people.resident_population AS dc_per_10000
    FROM crosswalk_population AS people
    LEFT JOIN per_capita_coverage USING (sa4_code)
    WHERE state_code = '1'
)
SELECT
    *,
    dc_share / (SELECT nullif(sum(dc_locations), 0) / sum(existing_locations) FROM regions) AS relative_dc_share,
    dc_per_10000 / (SELECT 10000 * nullif(sum(dc_locations), 0) / sum(resident_population) FROM regions)
        AS relative_dc_per_capita
FROM regions
