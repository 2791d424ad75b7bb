SELECT
    coalesce(sa4_match_method, reject_reason) AS outcome,
    sa4_code IS NOT NULL AS matched,
    count(*) AS location_count,
    count(*) / (SELECT count(*) FROM charging_locations) AS share,
    max(sa4_match_distance_m) AS max_distance_m
FROM assign_regions
GROUP BY 1, 2
