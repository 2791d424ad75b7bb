SELECT
    record_id, dataset_id, station_address, operator_standardised, number_of_plugs, charger_type, is_upcoming,
    charger_power_kw, latitude, longitude, postcode_conflict, sa4_code, gcc_code, sa4_match_method, sa4_match_distance_m
FROM enriched
