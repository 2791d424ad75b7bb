SELECT
    file_path, file_id, kind, source_url, split_part(file_path, '/', -1) AS local_filename, http_content_type,
    retrieved_at, octet_length(file_bytes) AS file_size_bytes, sha256(file_bytes) AS sha256
FROM landed_files
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY retrieved_at DESC, file_id DESC) = 1
