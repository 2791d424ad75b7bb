-- The rows of both register tables, with their white space tidied.
SELECT
    origin, record_id, dataset_id, published_at, retrieved_at,
    operator AS operator_raw, charger_type AS charger_type_raw, charger_rating AS charger_rating_raw,
    lganame AS lga_name_raw, pcode AS postcode_raw,
    trim(regexp_replace(
        COLUMNS(* EXCLUDE (origin, record_id, dataset_id, published_at, retrieved_at)), '[\t-\r\x85\pZ]+', ' ', 'g'
    ), ' ')
FROM downloaded_rows
