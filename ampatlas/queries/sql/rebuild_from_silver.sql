SELECT * FROM per_capita_coverage
