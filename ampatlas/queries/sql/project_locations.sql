SELECT
    record_id, round(x_m, 3) AS x_m, round(y_m, 3) AS y_m, point_hex,
    'POINT (' || longitude || ' ' || latitude || ')' AS point_wkt
FROM cleaned
JOIN encoded_positions USING (longitude, latitude)
JOIN projected ON x = longitude AND y = latitude
