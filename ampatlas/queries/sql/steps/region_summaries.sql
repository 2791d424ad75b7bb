-- The region summary of the first register, and of the register after its refreshes.
WITH snapshots AS (
    SELECT 'first' AS snapshot, origin, record_id FROM cleaned
    UNION ALL
    SELECT 'merged', origin, record_id FROM merge_register_refreshes
)
SELECT
    snapshot, sa4_code, sa4_name, gcc_code, gcc_name, sa4_area_sqkm,
    count(*) AS charging_location_count,
    sum(number_of_plugs)::BIGINT AS total_plug_count,
    round(avg(number_of_plugs), 2) AS avg_plugs_per_location,
    count(DISTINCT operator_standardised) AS operator_count,
    round(avg(charger_power_kw), 2) AS avg_charger_power_kw,
    max(charger_power_kw) AS max_charger_power_kw,
    round(1000 * count(*) / nullif(sa4_area_sqkm, 0), 2) AS locations_per_1000_sqkm,
    count(*) FILTER (sa4_match_method = 'nearest_fallback') AS fallback_location_count
FROM snapshots
JOIN cleaned_rows USING (origin, record_id)
JOIN placed_rows USING (origin, record_id)
GROUP BY snapshot, sa4_code, sa4_name, gcc_code, gcc_name, sa4_area_sqkm
