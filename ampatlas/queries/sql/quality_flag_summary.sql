WITH flags AS (
    SELECT
        address_needs_review, postcode_conflict, charger_rating_is_complex, charger_rating_needs_review,
        number_of_plugs_invalid, number_of_plugs_high_outlier, coordinate_invalid, coordinate_direction_suspicious,
        repeated_coordinate, potential_duplicate, is_upcoming,
        station_address IS NULL AS missing_station_address,
        operator_standardised IS NULL AS missing_operator_standardised
    FROM cleaned
)
SELECT *
FROM (SELECT count(nullif(COLUMNS(*), false)) AS "\0" FROM flags) UNPIVOT (record_count FOR flag IN (COLUMNS(*)))
