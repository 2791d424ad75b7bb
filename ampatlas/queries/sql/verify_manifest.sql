WITH sidecars AS (
    SELECT * FROM read_provenance QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY written_at DESC) = 1
)
SELECT
    file_path, file_id, kind,
    CASE
        WHEN written_at IS NULL THEN 'new'
        WHEN file_id IS NULL THEN 'file_gone'
        WHEN NOT readable THEN 'unreadable_sidecar'
        WHEN sidecars.sha256 IS DISTINCT FROM copies.sha256 THEN 'checksum_mismatch'
        WHEN sidecars.source_url IS DISTINCT FROM copies.source_url THEN 'source_mismatch'
        ELSE 'verified'
    END AS status
FROM upsert_file_manifest AS copies
FULL JOIN sidecars USING (file_path)
