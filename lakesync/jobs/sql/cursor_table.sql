-- The cursor after each succeeded run: the latest update its project has fetched so far.
WITH f AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
    FROM issue_fetches
), v AS (
    SELECT *, json_extract_string(body, '$.key') AS k
    FROM f
    WHERE is_obj AND json_type(body, '$.key') = 'VARCHAR' AND json_extract_string(body, '$.key') <> ''
), m AS (SELECT run_id, max(CASE WHEN regexp_full_match(json_extract_string(body, '$.fields.updated'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}\+1100') THEN try_strptime(left(json_extract_string(body, '$.fields.updated'), length(json_extract_string(body, '$.fields.updated')) - 5), '%Y-%m-%dT%H:%M:%S.%f') - INTERVAL 11 HOUR END) AS mx FROM v GROUP BY run_id),
o AS (SELECT s.*, m.mx FROM sync_runs s LEFT JOIN m USING (run_id)),
n AS (
    SELECT run_id, project_key, status, row_number() OVER w AS run_no, max(mx) OVER w AS last_update
    FROM o WINDOW w AS (PARTITION BY project_key ORDER BY started_at, run_id)
)
SELECT run_id, project_key, run_no, last_update FROM n WHERE status = 'succeeded'
