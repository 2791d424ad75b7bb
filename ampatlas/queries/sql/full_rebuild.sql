SELECT 'silver.ev_locations' AS table_name, count(*) AS row_count FROM charging_locations
UNION ALL SELECT 'silver.sa4_regions', count(*) FROM mapped_regions WHERE ste_code26 = '1'
UNION ALL SELECT 'silver.ev_locations_sa4', count(*) FROM enriched
UNION ALL SELECT 'silver.ev_locations_rejected', count(reject_reason) FROM assign_regions
UNION ALL SELECT 'silver.sa4_population', count(*) FROM population_silver
UNION ALL SELECT 'gold.sa4_ev_summary', count(*) FROM region_summary
UNION ALL SELECT 'gold.gcc_ev_summary', count(*) FROM parent_area_summary
UNION ALL SELECT 'gold.operator_ev_summary', count(*) FROM operator_summary
UNION ALL SELECT 'gold.charger_type_summary', count(*) FROM charger_type_summary
