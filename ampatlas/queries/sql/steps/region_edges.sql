-- Edges in degrees (x, y) and in metres (u, v).
SELECT
    sa4_code, polygon_no, ring_no,
    x AS x1, y AS y1, lead(x) OVER ring AS x2, lead(y) OVER ring AS y2,
    x_m AS u1, y_m AS v1, lead(x_m) OVER ring AS u2, lead(y_m) OVER ring AS v2
FROM region_vertices
JOIN projected USING (x, y)
WINDOW ring AS (PARTITION BY sa4_code, polygon_no, ring_no ORDER BY vertex_no)
QUALIFY x2 IS NOT NULL
