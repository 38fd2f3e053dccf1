-- Bug fetches: earlier runs form the target, later runs are appended as staged rows.
WITH f AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
    FROM issue_fetches
), v AS (
    SELECT *, json_extract_string(body, '$.key') AS k
    FROM f
    WHERE is_obj AND json_type(body, '$.key') = 'VARCHAR' AND json_extract_string(body, '$.key') <> ''
)
SELECT DISTINCT v.fetch_id, v.k AS issue_key,
       CASE WHEN s.started_at < TIMESTAMP '2025-04-01 00:00:00' THEN 'target' ELSE 'staged' END AS origin
FROM v JOIN sync_runs s USING (run_id)
WHERE json_extract_string(v.body, '$.fields.issuetype.name') = 'Bug'
