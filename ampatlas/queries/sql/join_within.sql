SELECT record_id, match_count, if(match_count = 1, containing_code, NULL) AS sa4_code
FROM cleaned
JOIN position_matches USING (longitude, latitude)
