SELECT record_id, operator_raw, operator, operator_standardised
FROM cleaned
