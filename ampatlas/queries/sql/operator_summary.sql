SELECT
    operator_standardised AS operator_name,
    count(*) AS charging_location_count,
    sum(number_of_plugs)::BIGINT AS total_plug_count,
    round(avg(number_of_plugs), 2) AS avg_plugs_per_location,
    count(DISTINCT sa4_code) AS sa4_coverage_count,
    count(DISTINCT gcc_code) AS gcc_coverage_count,
    round(avg(charger_power_kw), 2) AS avg_charger_power_kw,
    max(charger_power_kw) AS max_charger_power_kw
FROM enriched
WHERE operator_standardised IS NOT NULL
GROUP BY operator_standardised
