-- Last good run, the cursor to resume from, and runs to replay, per project.
WITH f AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
    FROM issue_fetches
), v AS (
    SELECT *, json_extract_string(body, '$.key') AS k
    FROM f
    WHERE is_obj AND json_type(body, '$.key') = 'VARCHAR' AND json_extract_string(body, '$.key') <> ''
), m AS (SELECT run_id, max(CASE WHEN regexp_full_match(json_extract_string(body, '$.fields.updated'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}\+1100') THEN try_strptime(left(json_extract_string(body, '$.fields.updated'), length(json_extract_string(body, '$.fields.updated')) - 5), '%Y-%m-%dT%H:%M:%S.%f') - INTERVAL 11 HOUR END) AS mx FROM v GROUP BY run_id),
o AS (SELECT s.*, m.mx FROM sync_runs s LEFT JOIN m USING (run_id)),
lg AS (SELECT project_key, arg_max(run_id, (started_at, run_id)) AS lg_run, max((started_at, run_id)) AS lg_pos FROM o WHERE status = 'succeeded' GROUP BY 1)
SELECT o.project_key, any_value(lg.lg_run) AS last_good_run_id,
       max(o.mx) FILTER (WHERE lg.lg_pos IS NOT NULL AND (o.started_at, o.run_id) <= lg.lg_pos) AS resume_cursor,
       count(*) FILTER (WHERE (lg.lg_pos IS NULL OR (o.started_at, o.run_id) > lg.lg_pos) AND o.status <> 'succeeded') AS replay_runs
FROM o LEFT JOIN lg USING (project_key) GROUP BY o.project_key
