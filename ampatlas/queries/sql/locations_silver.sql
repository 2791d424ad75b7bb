SELECT
    record_id, source_object_id, operator_raw, charger_type_raw, charger_rating_raw, lga_name_raw, postcode_raw,
    source, station_name, station_address, operator, operator_standardised, number_of_plugs, latitude, longitude,
    lga_name, postcode, charger_type, is_upcoming, address_postcode, charger_power_kw, charger_power_min_kw,
    charger_power_max_kw, coordinate_record_count, address_needs_review, postcode_conflict,
    charger_rating_is_complex, charger_rating_needs_review, number_of_plugs_invalid, number_of_plugs_high_outlier,
    coordinate_invalid, coordinate_direction_suspicious, repeated_coordinate, potential_duplicate
FROM cleaned
