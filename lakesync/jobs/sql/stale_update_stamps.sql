-- Fetches stamped at or before the cursor of their run.
WITH f AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
    FROM issue_fetches
), v AS (
    SELECT *, json_extract_string(body, '$.key') AS k
    FROM f
    WHERE is_obj AND json_type(body, '$.key') = 'VARCHAR' AND json_extract_string(body, '$.key') <> ''
), r AS (
    SELECT DISTINCT fetch_id, run_id, k AS issue_key, CASE WHEN regexp_full_match(json_extract_string(body, '$.fields.updated'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}\+1100') THEN try_strptime(left(json_extract_string(body, '$.fields.updated'), length(json_extract_string(body, '$.fields.updated')) - 5), '%Y-%m-%dT%H:%M:%S.%f') - INTERVAL 11 HOUR END AS updated_utc FROM v WHERE run_id IN (SELECT run_id FROM sync_runs)
), m AS (SELECT run_id, max(updated_utc) AS mx FROM r GROUP BY run_id),
c AS (
    SELECT s.run_id, date_trunc('minute', max(m.mx) OVER (PARTITION BY s.project_key ORDER BY s.started_at, s.run_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS cursor
    FROM sync_runs s LEFT JOIN m USING (run_id)
)
SELECT r.fetch_id, r.run_id, r.issue_key, r.updated_utc, c.cursor
FROM r JOIN c USING (run_id) WHERE r.updated_utc IS NOT NULL AND c.cursor IS NOT NULL AND r.updated_utc <= c.cursor
