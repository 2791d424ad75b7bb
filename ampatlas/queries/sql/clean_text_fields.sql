SELECT record_id, station_name, station_address, source, lga_name, address_needs_review
FROM cleaned
