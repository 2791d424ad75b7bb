SELECT record_id, nearest_code AS sa4_code, round(nearest_m, 3) AS distance_m, tied_regions
FROM cleaned
JOIN missed_positions USING (longitude, latitude)
