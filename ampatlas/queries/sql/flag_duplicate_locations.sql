SELECT record_id, coordinate_record_count, repeated_coordinate, potential_duplicate
FROM cleaned
