WITH RECURSIVE copies AS MATERIALIZED (
    SELECT file_id, b.folder, stem, taken_at, size_bytes,
           row_number() OVER (PARTITION BY b.folder, stem ORDER BY taken_at) AS place
    FROM <<backup_retention_plan>> b JOIN stored_files USING (file_id) WHERE taken_at IS NOT NULL
), judged AS (
    SELECT *, CAST(NULL AS BIGINT) AS accepted_bytes, size_bytes > 0 AS accepted FROM copies WHERE place = 1
    UNION ALL
    SELECT next.*, if(before.accepted, before.size_bytes, before.accepted_bytes) AS kept_bytes,
           next.size_bytes > 0 AND next.size_bytes >= 0.8 * coalesce(kept_bytes, 0)
    FROM judged before JOIN copies next
        ON next.folder = before.folder AND next.stem = before.stem AND next.place = before.place + 1
)
SELECT * EXCLUDE (place) FROM judged
