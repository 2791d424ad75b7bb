SELECT DISTINCT
    charger_type_raw, charger_rating_raw, charger_power_min_kw, charger_power_max_kw,
    charger_rating_is_complex, charger_rating_needs_review
FROM cleaned
WHERE charger_rating_is_complex OR charger_rating_needs_review
