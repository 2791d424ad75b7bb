SELECT
    tolerance_cm,
    count(*) FILTER (nearest_m <= tolerance_cm / 100 AND tied_regions = 1) AS recovered,
    count(*) FILTER (nearest_m <= tolerance_cm / 100 AND tied_regions > 1) AS tied,
    count(*) FILTER (nearest_m > tolerance_cm / 100) AS too_far,
    count(DISTINCT nearest_code) FILTER (nearest_m <= tolerance_cm / 100 AND tied_regions = 1) AS regions_gaining
FROM (SELECT unnest([10, 100, 500, 1000, 2500, 10000]) AS tolerance_cm)
LEFT JOIN (SELECT * FROM cleaned JOIN missed_positions USING (longitude, latitude)) ON true
GROUP BY tolerance_cm
