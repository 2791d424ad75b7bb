SELECT
    ranking,
    (row_number() OVER (PARTITION BY ranking ORDER BY measure DESC, record_id))::INT AS list_position,
    record_id, station_address, operator, charger_type, charger_rating_raw, charger_power_kw, number_of_plugs
FROM (
    SELECT *, unnest(['power', 'plugs']) AS ranking, unnest([charger_power_kw, number_of_plugs]) AS measure FROM cleaned
)
WHERE measure IS NOT NULL
QUALIFY list_position <= 20
