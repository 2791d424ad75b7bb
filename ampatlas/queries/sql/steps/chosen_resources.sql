WITH responses AS (
    SELECT
        *,
        list_filter(
            range(1, coalesce(len(resources), 0) + 1),
            lambda i: lower(resources[i].resource_format) = 'csv'
                AND NOT contains(lower(coalesce(resources[i].resource_name, '')), 'not updated')
        ) AS candidates
    FROM catalog_datasets
    QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY fetched_at DESC) = 1
)
SELECT
    dataset_id, title AS dataset_title, len(candidates) AS candidate_count, candidates[1]::INT AS resource_position,
    unnest(resources[candidates[1]])
FROM responses
