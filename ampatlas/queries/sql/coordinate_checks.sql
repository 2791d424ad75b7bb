WITH counts AS (
    SELECT
        count(*) FILTER (latitude IS NULL) AS missing_latitude,
        count(*) FILTER (longitude IS NULL) AS missing_longitude,
        count(*) FILTER ((latitude BETWEEN -90 AND 90) IS NOT true) AS latitude_out_of_range,
        count(*) FILTER ((longitude BETWEEN -180 AND 180) IS NOT true) AS longitude_out_of_range,
        count(*) FILTER (latitude = 0 AND longitude = 0) AS zero_zero_coordinates
    FROM cleaned
)
SELECT * FROM counts UNPIVOT (record_count FOR check_name IN (COLUMNS(*)))
