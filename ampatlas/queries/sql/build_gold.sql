SELECT
    (SELECT count(*) FROM charging_locations) AS ev_rows,
    (SELECT count(*) FROM mapped_regions WHERE ste_code26 = '1') AS sa4_rows,
    (SELECT count(*) FROM enriched) AS ev_sa4_rows,
    (SELECT count(reject_reason) FROM assign_regions) AS rejected_rows,
    (SELECT sum(charging_location_count)::BIGINT FROM region_summary) AS gold_sa4_locations,
    (SELECT sum(charging_location_count)::BIGINT FROM parent_area_summary) AS gold_gcc_locations,
    (SELECT sum(charging_location_count)::BIGINT FROM charger_type_summary) AS gold_charger_type_locations,
    (SELECT sum(fallback_location_count)::BIGINT FROM region_summary) AS fallback_count
