SELECT *
FROM downloaded_rows
QUALIFY rank() OVER (
    PARTITION BY dataset_id ORDER BY published_at DESC NULLS LAST, retrieved_at DESC, origin = 'refresh' DESC
) = 1
