-- The regions that contain or touch each position, by casting a ray across every edge at its height.
WITH rings AS (
    SELECT
        x, y, sa4_code, polygon_no, ring_no,
        count(*) FILTER ((y1 > y) != (y2 > y) AND ((x2 - x1) * (y - y1) > (y2 - y1) * (x - x1)) = (y2 > y1)) % 2 = 1
            AS inside,
        bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1) AND x BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_ring
    FROM positions
    JOIN region_edges ON y >= least(y1, y2) AND y <= greatest(y1, y2)
    GROUP BY x, y, sa4_code, polygon_no, ring_no
), polygons AS (
    SELECT
        x, y, sa4_code,
        bool_or(inside AND ring_no = 1) AND NOT bool_or(inside AND ring_no > 1) AS covered,
        bool_or(on_ring) AS touched
    FROM rings
    GROUP BY x, y, sa4_code, polygon_no
)
SELECT x AS longitude, y AS latitude, sa4_code, bool_or(touched) AS on_boundary
FROM polygons
GROUP BY x, y, sa4_code
HAVING bool_or(covered OR touched)
