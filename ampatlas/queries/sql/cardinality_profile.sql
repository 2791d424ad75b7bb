WITH fields AS (
    SELECT
        operator_standardised, charger_type, number_of_plugs::VARCHAR AS number_of_plugs,
        charger_power_kw::VARCHAR AS charger_power_kw, postcode, station_address, sa4_code, gcc_code
    FROM enriched
)
SELECT
    column_name, count(*) AS total_count, count(x) AS non_null_count, count(DISTINCT x) AS distinct_count,
    distinct_count + (non_null_count < total_count)::INT AS distinct_with_null
FROM fields UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
