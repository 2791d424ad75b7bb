-- Every cleaning rule that needs only the row itself.
WITH typed AS (
    SELECT
        *,
        list_transform(
            [objectid, number_of_plugs, latitude, longitude],
            lambda text: TRY_CAST(regexp_extract(text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) + 0
        ) AS parsed,
        list_transform(parsed, lambda value: if(isfinite(value), value, NULL)) AS numbers,
        trim(station_address, ', ') AS address,
        if(operator = 'Non-Networked', 'Non-networked', operator) AS label,
        coalesce(regexp_matches(charger_rating, '\d+\s*[xX]\s*\d+\s*[kK][wW]'), false) AS is_complex,
        regexp_extract_all(charger_rating, '(\d+(?:\.\d+)?)\s*[kK][wW]', 1)::DOUBLE[] AS figures
    FROM tidied_rows
), fields AS (
    SELECT
        origin, record_id, dataset_id, published_at, retrieved_at,
        if(numbers[1] % 1 = 0, TRY_CAST(numbers[1] AS BIGINT), NULL) AS source_object_id,
        operator_raw, charger_type_raw, charger_rating_raw, lga_name_raw, postcode_raw, source, station_name,
        address AS station_address,
        typed.station_address LIKE ',%' OR typed.station_address LIKE '%,' AS had_stray_comma,
        NOT regexp_full_match(pcode, '\d{4}') AS had_malformed_postcode,
        typed.operator AS operator_tidied,
        label AS operator,
        coalesce(standard_name, label) AS operator_standardised,
        if(numbers[2] > 0 AND numbers[2] % 1 = 0, TRY_CAST(numbers[2] AS BIGINT), NULL) AS number_of_plugs,
        numbers[3] AS latitude,
        numbers[4] AS longitude,
        lganame AS lga_name,
        nullif(regexp_extract(pcode, '\d{4}'), '') AS postcode,
        if(upper(typed.charger_type) IN ('AC', 'DC'), upper(typed.charger_type), NULL) AS charger_type,
        upper(typed.charger_type) = 'UPCOMING' AS is_upcoming,
        nullif(regexp_extract(address, '\b(\d{4})\b(?:,\s*Australia)?\s*$', 1), '') AS address_postcode,
        TRY_CAST(regexp_extract(charger_rating, '^(\d+(?:\.\d+)?)\s*(?:[kK][wW])?$', 1) AS DOUBLE) AS charger_power_kw,
        if(is_complex, list_min(figures), NULL) AS charger_power_min_kw,
        if(is_complex, list_max(figures), NULL) AS charger_power_max_kw,
        coalesce(regexp_full_match(address, '[A-Za-z .''-]+,\s*\d{4}'), false) AS address_needs_review,
        is_complex AS charger_rating_is_complex
    FROM typed
    LEFT JOIN operator_aliases ON operator_alias = label
)
SELECT
    *,
    coalesce(postcode != address_postcode, false) AS postcode_conflict,
    charger_rating_raw IS NOT NULL AND charger_power_kw IS NULL AND NOT charger_rating_is_complex
        AS charger_rating_needs_review,
    number_of_plugs IS NULL AS number_of_plugs_invalid,
    NOT coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false) AS coordinate_invalid,
    coalesce(latitude >= 0, false) OR coalesce(longitude <= 0, false) AS coordinate_direction_suspicious
FROM fields
