SELECT
    dataset_id,
    count(*) AS record_count,
    count(reject_reason) AS no_region_count,
    count(*) FILTER (number_of_plugs_invalid) AS invalid_plugs_count,
    count(*) FILTER (charger_rating_needs_review) AS unparsed_rating_count,
    count(*) FILTER (postcode_conflict) AS postcode_conflict_count,
    count(*) FILTER (address_needs_review) AS weak_address_count,
    count(sa4_code) FILTER (
        true NOT IN (number_of_plugs_invalid, charger_rating_needs_review, postcode_conflict, address_needs_review)
    ) / count(*) AS sound_share
FROM cleaned
JOIN assign_regions USING (record_id)
GROUP BY dataset_id
