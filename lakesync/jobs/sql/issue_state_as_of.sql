-- State of every issue after the last run started by 2025-04-01.
WITH f AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
    FROM issue_fetches
), v AS (
    SELECT *, json_extract_string(body, '$.key') AS k
    FROM f
    WHERE is_obj AND json_type(body, '$.key') = 'VARCHAR' AND json_extract_string(body, '$.key') <> ''
), k AS (
    SELECT v.k, v.fetch_id, v.run_id, s.started_at,
           json_extract_string(v.body, '$.fields.issuetype.name') AS issue_type,
           json_extract_string(v.body, '$.fields.status.name') AS status
    FROM v JOIN sync_runs s USING (run_id)
    WHERE s.started_at <= TIMESTAMP '2025-04-01 00:00:00'
)
SELECT k AS issue_key,
       arg_max(fetch_id, (started_at, run_id, fetch_id)) AS fetch_id,
       arg_max(run_id, (started_at, run_id, fetch_id)) AS run_id,
       arg_max(issue_type, (started_at, run_id, fetch_id)) AS issue_type,
       arg_max(status, (started_at, run_id, fetch_id)) AS status
FROM k GROUP BY k
