-- Per run: distinct fetches, and those not JSON objects or without a non-empty string key.
WITH f AS (
    SELECT DISTINCT fetch_id, run_id,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj, body
    FROM issue_fetches
), g AS (
    SELECT fetch_id, run_id, NOT is_obj AS not_json,
           is_obj AND NOT coalesce(CASE WHEN is_obj THEN json_type(body, '$.key') = 'VARCHAR' AND json_extract_string(body, '$.key') <> '' END, false) AS no_key
    FROM f
)
SELECT s.run_id, s.project_key, count(g.fetch_id) AS n_fetches,
       count(*) FILTER (WHERE g.not_json) AS n_not_json, count(*) FILTER (WHERE g.no_key) AS n_no_key
FROM sync_runs s LEFT JOIN g USING (run_id) GROUP BY s.run_id, s.project_key
