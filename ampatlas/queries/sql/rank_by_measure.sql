WITH bars (chart, member, measure_value) AS (
    SELECT 'region_locations', sa4_code, charging_location_count::DOUBLE FROM region_summary
    UNION ALL SELECT 'region_area_density', sa4_code, locations_per_1000_sqkm FROM region_summary
    UNION ALL SELECT 'region_per_10k', sa4_code, locations_per_10000_residents FROM per_capita_coverage
    UNION ALL SELECT 'parent_locations', gcc_code, charging_location_count FROM parent_area_summary
    UNION ALL SELECT 'operator_reach', operator_name, sa4_coverage_count FROM operator_summary
    UNION ALL SELECT 'type_locations', charger_type, charging_location_count FROM charger_type_summary
    UNION ALL SELECT 'type_avg_power', charger_type_display, avg(charger_power_kw) FROM enriched GROUP BY 2
)
SELECT *, rank() OVER (PARTITION BY chart ORDER BY measure_value DESC) AS member_rank
FROM bars
WHERE measure_value IS NOT NULL
