-- Each combination of selections with the records under its parent area and type, or with nulls if there are none.
WITH parents AS (
    SELECT gcc_name AS parent_selection FROM enriched UNION SELECT 'ALL'
), combinations AS (
    SELECT *, unnest(['existing', 'upcoming', 'ALL']) AS status_selection
    FROM (SELECT *, unnest(['AC', 'DC', 'Unknown', 'ALL']) AS type_selection FROM parents)
)
SELECT
    combinations.*, operator_standardised, sa4_code, charger_type, is_upcoming, number_of_plugs, charger_power_kw,
    record_id IS NOT NULL AND status_selection IN ('ALL', status) AS chosen
FROM combinations
LEFT JOIN enriched ON parent_selection IN ('ALL', gcc_name) AND type_selection IN ('ALL', charger_type_display)
