SELECT record_id, sa4_code, sa4_match_method, sa4_match_distance_m, reject_reason
FROM assigned_rows
WHERE origin = 'register'
