-- The Bug table after replacement: latest fetch id per key of the Bug batch.
WITH f AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
    FROM issue_fetches
), v AS (
    SELECT *, json_extract_string(body, '$.key') AS k
    FROM f
    WHERE is_obj AND json_type(body, '$.key') = 'VARCHAR' AND json_extract_string(body, '$.key') <> ''
), b AS (
    SELECT k, fetch_id, json_extract_string(body, '$.id') AS issue_id,
           CASE WHEN json_type(body, '$.fields.summary') = 'VARCHAR' THEN json_extract_string(body, '$.fields.summary') END AS summary
    FROM v WHERE json_extract_string(body, '$.fields.issuetype.name') = 'Bug'
)
SELECT k AS issue_key, arg_max(issue_id, fetch_id) AS issue_id, arg_max(summary, fetch_id) AS summary FROM b GROUP BY k
