SELECT
    later.* EXCLUDE (snapshot),
    later.charging_location_count - coalesce(earlier.charging_location_count, 0) AS location_change
FROM region_summaries AS later
LEFT JOIN region_summary AS earlier USING (sa4_code)
WHERE snapshot = 'merged'
