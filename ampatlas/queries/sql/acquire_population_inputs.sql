WITH copies AS (
    SELECT file_path, file_id, source_url, sha256(file_bytes) AS sha256
    FROM landed_files
    WHERE kind IN ('population', 'correspondence')
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY retrieved_at DESC, file_id DESC) = 1
), sidecars AS (
    SELECT * FROM read_provenance QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY written_at DESC) = 1
)
SELECT
    file_path, file_id, copies.sha256,
    CASE
        WHEN written_at IS NULL THEN 'new'
        WHEN NOT readable THEN 'unreadable_sidecar'
        WHEN sidecars.sha256 IS DISTINCT FROM copies.sha256 THEN 'checksum_mismatch'
        WHEN sidecars.source_url IS DISTINCT FROM copies.source_url THEN 'source_mismatch'
        ELSE 'verified'
    END AS status
FROM copies
LEFT JOIN sidecars USING (file_path)
