SELECT
    sa4_code,
    count(*) AS ac_locations,
    count(*) - count(*) FILTER (distance_m <= 1000) AS beyond_1_km,
    count(*) - count(*) FILTER (distance_m <= 5000) AS beyond_5_km,
    count(*) - count(*) FILTER (distance_m <= 25000) AS beyond_25_km,
    max(distance_m) AS max_distance_m
FROM nearest_dc_distance
GROUP BY sa4_code
