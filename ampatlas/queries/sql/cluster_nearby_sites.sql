WITH RECURSIVE records AS (
    SELECT record_id, nullif(operator_standardised, '') AS operator, x, y, x_m, y_m
    FROM cleaned
    JOIN projected ON x = longitude AND y = latitude
), spots AS (
    SELECT operator, x, y, x_m, y_m, min(record_id) AS spot FROM records WHERE operator IS NOT NULL GROUP BY ALL
), links AS (
    SELECT a.spot, b.spot AS other
    FROM (SELECT *, floor(x_m / 10) + unnest([-1, 0, 1]) AS strip FROM spots) AS a
    JOIN spots AS b ON a.operator = b.operator AND strip = floor(b.x_m / 10)
    WHERE sqrt((a.x_m - b.x_m) ** 2 + (a.y_m - b.y_m) ** 2) <= 10
), reached AS (
    SELECT spot, other FROM links
    UNION
    SELECT reached.spot, links.other FROM reached JOIN links ON links.spot = reached.other
), members AS (
    SELECT record_id, x, y, coalesce(site, record_id) AS site_id
    FROM records
    LEFT JOIN spots USING (operator, x, y)
    LEFT JOIN (SELECT spot, min(other) AS site FROM reached GROUP BY spot) USING (spot)
)
SELECT record_id, site_id, count(*) OVER site AS site_records, count(DISTINCT (x, y)) OVER site AS site_positions
FROM members
WINDOW site AS (PARTITION BY site_id)
