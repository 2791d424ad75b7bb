SELECT DISTINCT longitude AS x, latitude AS y FROM cleaned_rows WHERE NOT coordinate_invalid
