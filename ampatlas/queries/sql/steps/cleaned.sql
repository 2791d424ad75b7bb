-- The cleaned register, with the flags that need the whole table.
WITH register AS (
    SELECT * FROM cleaned_rows WHERE origin = 'register'
), fence AS (
    SELECT quantile_cont(number_of_plugs, [0.25, 0.75]) AS quartiles FROM register
)
SELECT
    *,
    coalesce(number_of_plugs > (SELECT quartiles[2] + 1.5 * (quartiles[2] - quartiles[1]) FROM fence), false)
        AS number_of_plugs_high_outlier,
    if(coordinate_invalid, 0, count(*) OVER (PARTITION BY latitude, longitude)) AS coordinate_record_count,
    coordinate_record_count > 1 AS repeated_coordinate,
    NOT coordinate_invalid AND count(*) OVER (
        PARTITION BY latitude, longitude, operator_tidied, number_of_plugs, charger_type, charger_rating_raw
    ) > 1 AS potential_duplicate
FROM register
