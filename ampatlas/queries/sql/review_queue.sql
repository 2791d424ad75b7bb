WITH broken AS (
    SELECT
        record_id, dataset_id, station_address,
        list_filter([
            if(had_stray_comma, 'stray_comma', NULL),
            if(had_malformed_postcode, 'malformed_postcode', NULL),
            if(postcode_conflict, 'postcode_conflict', NULL),
            if(address_needs_review, 'weak_address', NULL),
            if(charger_rating_needs_review, 'unparsed_rating', NULL),
            if(coordinate_invalid OR coordinate_direction_suspicious, 'bad_coordinates', NULL),
            if(reject_reason IS NOT NULL, 'no_region', NULL)
        ], lambda rule: rule IS NOT NULL) AS rules
    FROM cleaned
    JOIN assign_regions USING (record_id)
)
SELECT record_id, dataset_id, station_address, array_to_string(rules, ',') AS reasons, len(rules)::INT AS reason_count
FROM broken
WHERE len(rules) > 0
