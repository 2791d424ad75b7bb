SELECT
    latitude, longitude, operator_tidied AS operator, number_of_plugs, charger_type, charger_rating_raw,
    count(*) AS record_count, min(record_id) AS first_record_id,
    min(retrieved_at) AS first_seen, max(retrieved_at) AS last_seen
FROM cleaned
WHERE potential_duplicate
GROUP BY latitude, longitude, operator_tidied, number_of_plugs, charger_type, charger_rating_raw
