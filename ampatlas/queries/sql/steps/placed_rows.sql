SELECT
    origin, record_id, sa4_code, sa4_name26 AS sa4_name, gcc_code26 AS gcc_code, gcc_name26 AS gcc_name,
    areasqkm26 AS sa4_area_sqkm, sa4_match_method, sa4_match_distance_m
FROM assigned_rows
JOIN sa4_boundaries ON sa4_code26 = sa4_code
