-- Refetches of a key whose update text did not change since the key's previous run.
WITH f AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
    FROM issue_fetches
), v AS (
    SELECT *, json_extract_string(body, '$.key') AS k
    FROM f
    WHERE is_obj AND json_type(body, '$.key') = 'VARCHAR' AND json_extract_string(body, '$.key') <> ''
), kept AS (
    SELECT v.run_id, v.k, s.started_at,
           arg_max(json_extract_string(v.body, '$.fields.updated'), v.fetch_id) AS upd,
           arg_max(json_extract_string(v.body, '$.fields.project.key'), v.fetch_id) AS project_key
    FROM v JOIN sync_runs s USING (run_id) GROUP BY 1, 2, 3
), w AS (
    SELECT *, lag(upd) OVER (PARTITION BY k ORDER BY started_at, run_id) AS prev,
           row_number() OVER (PARTITION BY k ORDER BY started_at, run_id) AS rn
    FROM kept
)
SELECT project_key, count(*) FILTER (WHERE rn > 1) AS n_refetches, count(*) FILTER (WHERE rn > 1 AND upd = prev) AS n_unchanged
FROM w GROUP BY project_key
