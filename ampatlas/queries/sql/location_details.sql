SELECT
    record_id,
    row_number() OVER (ORDER BY station_display NULLS LAST, record_id) AS list_position,
    station_display, operator_standardised, charger_type_display, sa4_name, charger_power_kw, number_of_plugs,
    is_upcoming, latitude, longitude
FROM enriched
WHERE gcc_name = 'Rest of Veldoria' AND charger_type_display IN ('DC', 'Unknown')
