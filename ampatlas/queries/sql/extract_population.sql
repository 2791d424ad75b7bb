WITH cells AS (
    SELECT * FROM population_cells WHERE sheet = 'Table 3'
), headers AS (
    SELECT
        sheet,
        min(col_no) FILTER (text_value = 'SA4 code') AS code_column,
        min(col_no) FILTER (text_value = 'SA4 name') AS name_column
    FROM cells
    WHERE row_no = 6
    GROUP BY sheet
)
SELECT
    state.row_no,
    year::BIGINT AS population_year,
    trunc(state.number_value)::BIGINT::VARCHAR AS state_code,
    trunc(code.number_value)::BIGINT::VARCHAR AS sa4_code_2021,
    label.text_value AS population_sa4_name,
    figure.number_value AS resident_population
FROM cells AS state
JOIN headers USING (sheet)
JOIN year_columns USING (sheet)
JOIN cells AS code ON code.row_no = state.row_no AND code.col_no = code_column AND code.number_value IS NOT NULL
LEFT JOIN cells AS label ON label.row_no = state.row_no AND label.col_no = name_column
LEFT JOIN cells AS figure ON figure.row_no = state.row_no AND figure.col_no = year_column
WHERE state.row_no >= 7 AND state.col_no = 1 AND state.number_value IS NOT NULL AND name_column IS NOT NULL
