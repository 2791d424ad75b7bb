WITH documents AS (
    SELECT DISTINCT file_path, written_at, if(json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL) AS body
    FROM provenance_sidecars
)
SELECT
    file_path, written_at,
    body IS NOT NULL AS readable,
    body ->> 'source_url' AS source_url,
    TRY_CAST(body ->> 'retrieved_at_utc' AS TIMESTAMPTZ) AS retrieved_at_utc,
    body ->> 'sha256' AS sha256,
    body ->> 'publisher' AS publisher,
    body ->> 'reference_date' AS reference_date,
    body ->> 'dataset_title' AS dataset_title,
    body ->> 'local_filename' AS local_filename,
    TRY_CAST(body ->> 'file_size_bytes' AS BIGINT) AS file_size_bytes,
    body ->> 'http_content_type' AS http_content_type
FROM documents
