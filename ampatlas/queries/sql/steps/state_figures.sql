SELECT *, coalesce(resident_population > 0 AND resident_population % 1 = 0, false) AS is_usable
FROM extract_population
WHERE population_year = 2025
