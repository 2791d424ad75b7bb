SELECT record_id, latitude, longitude, coordinate_invalid, coordinate_direction_suspicious
FROM cleaned
