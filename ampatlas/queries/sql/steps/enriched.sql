SELECT
    *,
    coalesce(charger_type, 'Unknown') AS charger_type_display,
    coalesce(station_name, station_address) AS station_display,
    CASE is_upcoming WHEN true THEN 'upcoming' WHEN false THEN 'existing' END AS status
FROM cleaned
JOIN placed_rows USING (origin, record_id)
