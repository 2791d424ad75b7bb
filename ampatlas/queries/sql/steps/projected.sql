-- Every position and vertex in Australian Albers metres. The cone's constants are derived here as well.
WITH points AS (
    SELECT x, y FROM positions
    UNION SELECT x, y FROM region_vertices
    UNION SELECT 132, unnest([0, -18, -36])
), terms AS (
    SELECT
        x, y,
        sqrt(2 / 298.257222101 - 1 / 298.257222101 ** 2) AS e,
        sin(radians(y)) AS s,
        (1 - s * s) / (1 - e * e * s * s) AS m2,
        (1 - e * e) * (s / (1 - e * e * s * s) - ln((1 - e * s) / (1 + e * s)) / (2 * e)) AS q
    FROM points
), cone AS (
    SELECT
        (max(m2) FILTER (y = -18) - max(m2) FILTER (y = -36))
            / (max(q) FILTER (y = -36) - max(q) FILTER (y = -18)) AS n,
        max(m2) FILTER (y = -18) + n * max(q) FILTER (y = -18) AS c
    FROM terms
), polar AS (
    SELECT
        x, y,
        6378137 * sqrt((SELECT c FROM cone) - (SELECT n FROM cone) * q) / (SELECT n FROM cone) AS rho,
        (SELECT n FROM cone) * radians(if(x - 132 < -180, x - 132 + 360, x - 132)) AS theta
    FROM terms
)
SELECT x, y, rho * sin(theta) AS x_m, (SELECT 6378137 * sqrt(c) / n FROM cone) - rho * cos(theta) AS y_m
FROM polar
