SELECT sheet, number_value AS year, min(col_no) AS year_column
FROM population_cells
WHERE row_no = 5 AND number_value IS NOT NULL
GROUP BY sheet, number_value
