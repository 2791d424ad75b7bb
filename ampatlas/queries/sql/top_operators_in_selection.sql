SELECT
    parent_selection, type_selection, status_selection,
    operator_standardised AS operator_name,
    count(*) AS total_locations,
    (rank() OVER (PARTITION BY parent_selection, type_selection, status_selection ORDER BY count(*) DESC))::INT
        AS operator_rank
FROM selected_rows
WHERE chosen AND operator_standardised IS NOT NULL
GROUP BY parent_selection, type_selection, status_selection, operator_standardised
QUALIFY operator_rank <= 10
