WITH snapshots AS (
    SELECT false AS is_new, origin, record_id FROM cleaned
    UNION ALL
    SELECT true, origin, record_id FROM merge_register_refreshes
), records AS (
    SELECT
        *,
        json_array(operator_standardised, number_of_plugs, charger_type, is_upcoming, charger_rating_raw) AS content
    FROM snapshots
    JOIN cleaned_rows USING (origin, record_id)
    WHERE NOT coordinate_invalid
), sites AS (
    SELECT
        dataset_id, latitude, longitude,
        count(*) FILTER (NOT is_new) AS old_records,
        count(*) FILTER (is_new) AS new_records,
        count(*) FILTER (NOT is_new AND is_upcoming) AS old_upcoming,
        count(*) FILTER (is_new AND is_upcoming) AS new_upcoming,
        count(*) FILTER (is_new AND NOT is_upcoming) > count(*) FILTER (NOT is_new AND NOT is_upcoming) AS more_existing
    FROM records
    GROUP BY dataset_id, latitude, longitude
    HAVING list_sort(list(content) FILTER (is_new)) IS DISTINCT FROM list_sort(list(content) FILTER (NOT is_new))
)
SELECT
    dataset_id, latitude, longitude,
    CASE
        WHEN old_records = 0 THEN 'added'
        WHEN new_records = 0 THEN 'removed'
        WHEN new_upcoming < old_upcoming AND more_existing THEN 'commissioned'
        ELSE 'changed'
    END AS change_kind,
    old_records, new_records, old_upcoming, new_upcoming
FROM sites
