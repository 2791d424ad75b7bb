WITH sites AS (
    SELECT record_id, sa4_code, charger_type, x_m, y_m FROM enriched JOIN projected ON x = longitude AND y = latitude
)
SELECT
    ac.record_id, ac.sa4_code,
    round(sqrt(min((ac.x_m - dc.x_m) * (ac.x_m - dc.x_m) + (ac.y_m - dc.y_m) * (ac.y_m - dc.y_m))), 3) AS distance_m
FROM sites AS ac
LEFT JOIN sites AS dc ON dc.charger_type = 'DC'
WHERE ac.charger_type = 'AC'
GROUP BY ac.record_id, ac.sa4_code
