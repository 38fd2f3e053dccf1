-- One parsed row per valid fetch with a type name.
WITH f AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
    FROM issue_fetches
), v AS (
    SELECT *, json_extract_string(body, '$.key') AS k
    FROM f
    WHERE is_obj AND json_type(body, '$.key') = 'VARCHAR' AND json_extract_string(body, '$.key') <> ''
)
SELECT DISTINCT fetch_id, run_id, k AS issue_key, json_extract_string(body, '$.id') AS issue_id,
       json_extract_string(body, '$.fields.issuetype.name') AS issue_type,
       json_extract_string(body, '$.fields.project.key') AS project_key,
       json_extract_string(body, '$.fields.updated') AS updated_text
FROM v WHERE json_extract_string(body, '$.fields.issuetype.name') IS NOT NULL
