SELECT x AS longitude, y AS latitude, count(sa4_code) AS match_count, max(sa4_code) AS containing_code
FROM positions
LEFT JOIN regions_met ON longitude = x AND latitude = y AND NOT on_boundary
GROUP BY x, y
