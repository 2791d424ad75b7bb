SELECT
    present.column_name AS present_column,
    missing.column_name AS missing_column,
    count(present.raw_value) AS present_count,
    count(present.raw_value) FILTER (missing.raw_value IS NULL) AS record_count,
    record_count / nullif(present_count, 0) AS share
FROM raw_values AS present
JOIN raw_values AS missing USING (record_id)
WHERE present.column_name != missing.column_name
GROUP BY present_column, missing_column
