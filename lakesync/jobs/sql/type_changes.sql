-- Kept row per (run, key); rows whose type differs from the key's previous kept row.
WITH f AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
    FROM issue_fetches
), v AS (
    SELECT *, json_extract_string(body, '$.key') AS k
    FROM f
    WHERE is_obj AND json_type(body, '$.key') = 'VARCHAR' AND json_extract_string(body, '$.key') <> ''
), kept AS (
    SELECT v.run_id, v.k, s.started_at,
           arg_max(json_extract_string(v.body, '$.fields.issuetype.name'), v.fetch_id) AS t
    FROM v JOIN sync_runs s USING (run_id)
    GROUP BY v.run_id, v.k, s.started_at
), w AS (
    SELECT *, lag(t) OVER (PARTITION BY k ORDER BY started_at, run_id) AS prev,
           row_number() OVER (PARTITION BY k ORDER BY started_at, run_id) AS rn
    FROM kept
)
SELECT k AS issue_key, run_id, prev AS from_type, t AS to_type, started_at AS changed_at
FROM w WHERE rn > 1 AND t IS DISTINCT FROM prev
