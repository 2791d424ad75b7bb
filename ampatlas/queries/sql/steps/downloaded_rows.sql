-- Every line of the register and of its refreshes, once.
SELECT 'register' AS origin, * FROM charging_locations
UNION ALL
SELECT DISTINCT 'refresh', * FROM location_refreshes
