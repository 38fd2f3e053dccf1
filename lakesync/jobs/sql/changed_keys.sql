-- Every (run, key) fetched, whatever the type.
WITH f AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
    FROM issue_fetches
), v AS (
    SELECT *, json_extract_string(body, '$.key') AS k
    FROM f
    WHERE is_obj AND json_type(body, '$.key') = 'VARCHAR' AND json_extract_string(body, '$.key') <> ''
)
SELECT DISTINCT run_id, k AS issue_key FROM v
