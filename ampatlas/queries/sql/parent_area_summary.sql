SELECT
    gcc_code, gcc_name,
    count(*) AS charging_location_count,
    sum(number_of_plugs)::BIGINT AS total_plug_count,
    round(avg(number_of_plugs), 2) AS avg_plugs_per_location,
    count(DISTINCT operator_standardised) AS operator_count,
    round(avg(charger_power_kw), 2) AS avg_charger_power_kw,
    max(charger_power_kw) AS max_charger_power_kw,
    count(DISTINCT sa4_code) AS sa4_count,
    count(*) FILTER (sa4_match_method = 'nearest_fallback') AS fallback_location_count
FROM enriched
GROUP BY gcc_code, gcc_name
