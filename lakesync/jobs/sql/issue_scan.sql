-- One row per (run, issue key) among valid landed rows: largest fetch id, its issue id, row count.
WITH f AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
    FROM issue_fetches
), v AS (
    SELECT *, json_extract_string(body, '$.key') AS k
    FROM f
    WHERE is_obj AND json_type(body, '$.key') = 'VARCHAR' AND json_extract_string(body, '$.key') <> ''
)
SELECT run_id, k AS issue_key,
       arg_max(json_extract_string(body, '$.id'), fetch_id) AS issue_id,
       max(fetch_id) AS fetch_id, count(*) AS n_rows
FROM v GROUP BY run_id, k
