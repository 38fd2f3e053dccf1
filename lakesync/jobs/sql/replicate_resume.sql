-- Tables to copy again per batch: the deciding attempt is not verified.
WITH a AS (SELECT DISTINCT * FROM copy_attempts), d AS (
    SELECT batch_id, table_oid, arg_max(attempt_id, (started_at, attempt_id)) AS attempt_id FROM a GROUP BY 1, 2
), x AS (
    SELECT a.batch_id, a.table_oid,
           CASE WHEN ended_at IS NULL THEN 'no_end' WHEN error_text IS NOT NULL THEN 'error'
                WHEN version_after IS NULL THEN 'target_missing'
                WHEN version_before IS NOT NULL AND NOT version_after > version_before THEN 'version_unchanged' END AS reason
    FROM a JOIN d USING (batch_id, table_oid, attempt_id)
)
SELECT x.batch_id, x.table_oid, c.table_schema, c.table_name, x.reason
FROM x LEFT JOIN source_catalog c USING (table_oid) WHERE reason IS NOT NULL
