SELECT
    origin, record_id,
    CASE
        WHEN coordinate_invalid THEN 'invalid_coordinates'
        WHEN match_count > 1 THEN 'overlap'
        WHEN nearest_m > 10 THEN 'too_far'
        WHEN tied_regions > 1 THEN 'tie'
    END AS reject_reason,
    if(reject_reason IS NULL, coalesce(containing_code, nearest_code), NULL) AS sa4_code,
    if(reject_reason IS NULL, if(match_count = 1, 'within', 'nearest_fallback'), NULL) AS sa4_match_method,
    if(reject_reason IS NULL, round(nearest_m, 3), NULL) AS sa4_match_distance_m
FROM cleaned_rows
LEFT JOIN position_matches USING (longitude, latitude)
LEFT JOIN missed_positions USING (longitude, latitude)
