WITH contents AS (
    SELECT DISTINCT * EXCLUDE (record_id, dataset_id, published_at, retrieved_at) FROM charging_locations
)
SELECT
    count(*) AS total_rows,
    count(*) - (SELECT count(*) FROM contents) AS duplicate_rows,
    count(DISTINCT (latitude, longitude)) FILTER (repeated_coordinate) AS repeated_coordinates,
    count(*) FILTER (repeated_coordinate) AS records_involved,
    coalesce(max(coordinate_record_count) FILTER (repeated_coordinate), 0) AS largest_group
FROM cleaned
