WITH wanted AS (
    SELECT *, nullif(regexp_replace(url, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS source_url
    FROM chosen_resources
), downloads AS (
    SELECT *
    FROM landed_files
    WHERE kind = 'register'
    QUALIFY row_number() OVER (PARTITION BY source_url ORDER BY retrieved_at DESC, file_id DESC) = 1
)
SELECT
    dataset_id,
    CASE
        WHEN candidate_count = 0 THEN 'no_resource'
        WHEN source_url IS NULL THEN 'no_url'
        WHEN file_id IS NULL THEN 'not_landed'
        ELSE 'ok'
    END AS status,
    dataset_title, resource_id, resource_name, resource_format,
    description AS resource_description,
    last_modified AS resource_last_modified,
    source_url,
    retrieved_at AS retrieved_at_utc,
    if(status = 'ok', split_part(regexp_extract(source_url, '^[^?#]*'), '/', -1), NULL) AS local_filename,
    octet_length(file_bytes) AS file_size_bytes,
    sha256(file_bytes) AS sha256,
    http_content_type
FROM wanted
LEFT JOIN downloads USING (source_url)
