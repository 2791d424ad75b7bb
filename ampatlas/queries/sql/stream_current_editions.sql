SELECT
    dataset_id, published_at, retrieved_at,
    count(*) AS record_count,
    count(*) FILTER (NOT is_upcoming) AS existing_count,
    count(*) FILTER (charger_type = 'DC') AS dc_count,
    count(*) OVER (PARTITION BY dataset_id) AS edition_count
FROM cleaned_rows
WHERE origin = 'refresh'
GROUP BY dataset_id, published_at, retrieved_at
QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY published_at DESC NULLS LAST, retrieved_at DESC) = 1
