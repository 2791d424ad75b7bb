SELECT
    charger_type_display AS charger_type,
    count(*) AS charging_location_count,
    sum(number_of_plugs)::BIGINT AS total_plug_count,
    round(avg(number_of_plugs), 2) AS avg_plugs_per_location,
    round(avg(charger_power_kw), 2) AS avg_charger_power_kw,
    max(charger_power_kw) AS max_charger_power_kw,
    count(DISTINCT sa4_code) AS sa4_coverage_count
FROM enriched
GROUP BY charger_type_display
