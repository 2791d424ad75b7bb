-- For positions inside no region: the nearest region, by measuring every edge of every region.
WITH missed AS (
    SELECT longitude, latitude, x_m, y_m
    FROM position_matches
    JOIN projected ON x = longitude AND y = latitude
    WHERE match_count = 0
), offsets AS (
    SELECT
        longitude, latitude, sa4_code, u2 - u1 AS du, v2 - v1 AS dv, x_m - u1 AS pu, y_m - v1 AS pv,
        least(1, greatest(0, (pu * du + pv * dv) / (du * du + dv * dv))) AS t,
        (v1 > y_m) != (v2 > y_m) AND pu < du * pv / dv AS crosses
    FROM missed
    JOIN region_edges ON u1 != u2 OR v1 != v2
), distances AS (
    SELECT
        longitude, latitude, sa4_code,
        if(count(*) FILTER (crosses) % 2 = 1, 0, sqrt(min((pu - t * du) ** 2 + (pv - t * dv) ** 2))) AS metres
    FROM offsets
    GROUP BY longitude, latitude, sa4_code
), tied AS (
    SELECT * FROM distances QUALIFY metres - min(metres) OVER (PARTITION BY longitude, latitude) <= 0.001
)
SELECT longitude, latitude, min(sa4_code) AS nearest_code, min(metres) AS nearest_m, count(*) AS tied_regions
FROM tied
GROUP BY longitude, latitude
