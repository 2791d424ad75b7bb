SELECT * FROM sa4_boundaries WHERE len(flatten(geometry)) > 0
