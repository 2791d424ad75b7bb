SELECT record_id, postcode, address_postcode, postcode_conflict
FROM cleaned
