SELECT
    record_id, charger_type, is_upcoming, charger_power_kw, charger_power_min_kw, charger_power_max_kw,
    charger_rating_is_complex, charger_rating_needs_review
FROM cleaned
