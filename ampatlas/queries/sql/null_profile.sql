SELECT column_name, count(*) - count(raw_value) AS missing_count, 100 * missing_count / count(*) AS missing_percent
FROM raw_values
GROUP BY column_name
