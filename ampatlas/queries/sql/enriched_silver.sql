SELECT silver.*, point_hex AS geometry_hex, placed.* EXCLUDE (origin, record_id)
FROM locations_silver AS silver
JOIN placed_rows AS placed USING (record_id)
JOIN encoded_positions USING (longitude, latitude)
WHERE origin = 'register'
