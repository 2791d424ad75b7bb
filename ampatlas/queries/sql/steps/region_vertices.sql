-- The vertices of the studied state's regions. Ring 1 of a polygon is its shell.
WITH polygons AS (
    SELECT sa4_code26 AS sa4_code, unnest(geometry) AS rings, generate_subscripts(geometry, 1) AS polygon_no
    FROM mapped_regions
    WHERE ste_code26 = '1'
), rings AS (
    SELECT sa4_code, polygon_no, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no FROM polygons
)
SELECT sa4_code, polygon_no, ring_no, generate_subscripts(ring, 1) AS vertex_no, unnest(ring, recursive := true)
FROM rings
