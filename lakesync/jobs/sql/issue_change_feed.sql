-- What each run changed in the issue tables: the key's table before the run and after it.
WITH f AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
    FROM issue_fetches
), v AS (
    SELECT *, json_extract_string(body, '$.key') AS k
    FROM f
    WHERE is_obj AND json_type(body, '$.key') = 'VARCHAR' AND json_extract_string(body, '$.key') <> ''
), t AS (
    SELECT type_name, CASE WHEN count(*) OVER (PARTITION BY lower(base)) > 1 THEN base || '_' || type_id ELSE base END AS table_name
    FROM (
        SELECT type_id, type_name,
               CASE WHEN regexp_matches(c, '^[A-Za-z_]') THEN c ELSE '_' || c END || CASE WHEN is_subtask THEN '_subtask' ELSE '' END AS base
        FROM (SELECT *, regexp_replace(strip_accents(type_name), '[^A-Za-z0-9_]', '_', 'g') AS c FROM issue_types)
    )
), r AS (
    SELECT v.run_id, v.k, any_value(s.project_key) AS project_key, any_value(s.started_at) AS started_at, max(v.fetch_id) AS fetch_id,
           arg_max(json_extract_string(v.body, '$.fields.issuetype.name'), v.fetch_id) AS type_name
    FROM v JOIN sync_runs s USING (run_id) WHERE s.status <> 'failed' GROUP BY v.run_id, v.k
), m AS (
    SELECT r.*, t.table_name AS to_table, lag(t.table_name) OVER (PARTITION BY k ORDER BY started_at, run_id) AS from_table
    FROM r LEFT JOIN t ON t.type_name = r.type_name AND t.type_name <> 'Epic'
)
SELECT run_id, k AS issue_key, project_key,
       CASE WHEN from_table IS NULL THEN 'insert' WHEN to_table IS NULL THEN 'delete' WHEN from_table <> to_table THEN 'move' ELSE 'update' END AS change,
       from_table, to_table, fetch_id
FROM m WHERE from_table IS NOT NULL OR to_table IS NOT NULL
