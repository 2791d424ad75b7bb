WITH sums AS (
    SELECT
        state_code, population_year,
        count(*) AS region_count,
        count(*) FILTER (resident_population IS NULL OR resident_population <= 0 OR resident_population % 1 != 0)
            AS bad_value_count,
        sum(resident_population) AS population_sum
    FROM extract_population
    GROUP BY state_code, population_year
), lines AS (
    SELECT sheet, number_value AS state, min(row_no) AS line
    FROM population_cells
    WHERE sheet = 'Table 5' AND col_no = 1 AND row_no >= 7
    GROUP BY sheet, number_value
), totals AS (
    SELECT state, year, number_value AS control_total
    FROM lines
    JOIN year_columns USING (sheet)
    JOIN population_cells USING (sheet)
    WHERE row_no = line AND col_no = year_column
)
SELECT
    sums.*, control_total,
    population_sum - control_total AS difference,
    coalesce(population_sum = control_total, false) AS reconciled
FROM sums
LEFT JOIN totals ON state = state_code::DOUBLE AND year = population_year
