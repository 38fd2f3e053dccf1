-- Status, rows and seconds of each logged copy.
WITH a AS (SELECT DISTINCT * FROM copy_attempts), r AS (
    SELECT a.*, coalesce(ended_at IS NOT NULL AND version_after IS NOT NULL AND rows_written IS NOT NULL AND error_text IS NULL
                AND (version_before IS NULL OR version_after > version_before), false) AS ok
    FROM a
)
SELECT r.batch_id, r.attempt_id, c.table_name, CASE WHEN ok THEN 'ok' ELSE 'failed' END AS status,
       CASE WHEN ok THEN rows_written END AS rows_written, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds
FROM r LEFT JOIN source_catalog c USING (table_oid)
