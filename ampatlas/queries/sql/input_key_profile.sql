WITH key_groups (table_name, size) AS (
    SELECT 'charging_locations', count(*) FROM charging_locations GROUP BY record_id
    UNION ALL SELECT 'location_refreshes', count(*) FROM location_refreshes GROUP BY record_id
    UNION ALL SELECT 'operator_aliases', count(*) FROM operator_aliases GROUP BY operator_alias
    UNION ALL SELECT 'sa4_boundaries', count(*) FROM sa4_boundaries GROUP BY sa4_code26
    UNION ALL SELECT 'draft_boundaries', count(*) FROM draft_boundaries GROUP BY feature_id
    UNION ALL SELECT 'sa4_correspondence', count(*) FROM sa4_correspondence GROUP BY sa4_code_2021, sa4_code_2026
    UNION ALL SELECT 'population_cells', count(*) FROM population_cells GROUP BY sheet, row_no, col_no
    UNION ALL SELECT 'catalog_datasets', count(*) FROM catalog_datasets GROUP BY dataset_id, fetched_at
    UNION ALL SELECT 'landed_files', count(*) FROM landed_files GROUP BY file_id
    UNION ALL SELECT 'provenance_sidecars', count(*) FROM provenance_sidecars GROUP BY file_path, written_at
)
SELECT
    table_name, sum(size)::BIGINT AS row_count, count(*) AS key_count,
    count(*) FILTER (size > 1) AS repeated_keys, max(size) AS largest_group
FROM key_groups
GROUP BY table_name
