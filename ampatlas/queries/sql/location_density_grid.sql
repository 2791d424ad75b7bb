SELECT
    floor(8 * longitude)::INT AS cell_x,
    floor(8 * latitude)::INT AS cell_y,
    count(*) AS location_count,
    count(DISTINCT (latitude, longitude)) AS position_count,
    count(*) FILTER (charger_type = 'DC') AS dc_count
FROM cleaned
WHERE NOT coordinate_invalid
GROUP BY cell_x, cell_y
