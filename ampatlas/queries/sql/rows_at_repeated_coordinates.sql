SELECT * EXCLUDE (published_at, retrieved_at)
FROM charging_locations
WHERE record_id IN (SELECT record_id FROM cleaned WHERE repeated_coordinate)
