SELECT column_name, raw_value, count(*) AS record_count, count(*) / (SELECT count(*) FROM charging_locations) AS share
FROM raw_values
WHERE column_name IN ('operator', 'charger_type', 'charger_rating', 'number_of_plugs', 'source')
GROUP BY column_name, raw_value
