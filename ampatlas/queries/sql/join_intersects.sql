SELECT record_id, sa4_code, on_boundary
FROM cleaned
LEFT JOIN regions_met USING (longitude, latitude)
WHERE NOT coordinate_invalid
