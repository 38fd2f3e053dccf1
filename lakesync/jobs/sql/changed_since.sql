-- One project's fetches updated strictly after the cursor 2025/03/01 08:15 Noumea time.
WITH f AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
    FROM issue_fetches
), v AS (
    SELECT *, json_extract_string(body, '$.key') AS k
    FROM f
    WHERE is_obj AND json_type(body, '$.key') = 'VARCHAR' AND json_extract_string(body, '$.key') <> ''
), r AS (
    SELECT DISTINCT fetch_id, k AS issue_key, CASE WHEN regexp_full_match(json_extract_string(body, '$.fields.updated'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}\+1100') THEN try_strptime(left(json_extract_string(body, '$.fields.updated'), length(json_extract_string(body, '$.fields.updated')) - 5), '%Y-%m-%dT%H:%M:%S.%f') - INTERVAL 11 HOUR END AS updated_utc,
           json_extract_string(body, '$.fields.project.key') AS project_key
    FROM v
)
SELECT fetch_id, issue_key, updated_utc FROM r
WHERE project_key = 'OPS' AND updated_utc > TIMESTAMP '2025-02-28 21:15:00'
