-- Validity intervals of each issue's distinct fetched versions.
WITH f AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
    FROM issue_fetches
), v AS (
    SELECT *, json_extract_string(body, '$.key') AS k
    FROM f
    WHERE is_obj AND json_type(body, '$.key') = 'VARCHAR' AND json_extract_string(body, '$.key') <> ''
), kept AS (
    SELECT v.run_id, v.k, s.started_at, max(v.fetch_id) AS fetch_id,
           arg_max(json_extract_string(v.body, '$.fields.updated'), v.fetch_id) AS upd,
           arg_max(json_extract_string(v.body, '$.fields.issuetype.name'), v.fetch_id) AS issue_type
    FROM v JOIN sync_runs s USING (run_id) GROUP BY 1, 2, 3
), w AS (
    SELECT *, lag(upd) OVER (PARTITION BY k ORDER BY started_at, run_id) AS prev,
           row_number() OVER (PARTITION BY k ORDER BY started_at, run_id) AS rn
    FROM kept
), starts AS (SELECT * FROM w WHERE rn = 1 OR upd IS DISTINCT FROM prev)
SELECT k AS issue_key, CAST(row_number() OVER (PARTITION BY k ORDER BY started_at, run_id) AS INTEGER) AS version_no,
       fetch_id, issue_type, started_at AS valid_from,
       lead(started_at) OVER (PARTITION BY k ORDER BY started_at, run_id) AS valid_to
FROM starts
