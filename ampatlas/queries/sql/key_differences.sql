WITH codes AS (
    SELECT sa4_code26 AS code FROM mapped_regions UNION SELECT sa4_code_2026 FROM sa4_correspondence
), counts AS (
    SELECT
        code AS sa4_code,
        (SELECT count(*) FROM mapped_regions WHERE sa4_code26 = code) AS boundary_rows,
        (SELECT count(*) FROM sa4_correspondence WHERE sa4_code_2026 = code) AS link_rows,
        (SELECT count(*) FROM crosswalk_population WHERE sa4_code = code AND status = 'ok') AS population_rows,
        (SELECT count(*) FROM assign_regions WHERE sa4_code = code) AS location_rows
    FROM codes
    WHERE code IS NOT NULL
)
SELECT *
FROM counts
WHERE [boundary_rows, link_rows, population_rows] != [1, 1, 1]
    OR location_rows = 0 AND sa4_code IN (SELECT sa4_code26 FROM mapped_regions WHERE ste_code26 = '1')
