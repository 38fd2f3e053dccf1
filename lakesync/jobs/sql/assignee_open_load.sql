-- Open issues per assignee and priority, from each issue's latest version.
WITH f AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
    FROM issue_fetches
), v AS (
    SELECT *, json_extract_string(body, '$.key') AS k
    FROM f
    WHERE is_obj AND json_type(body, '$.key') = 'VARCHAR' AND json_extract_string(body, '$.key') <> ''
), r AS (
    SELECT k, fetch_id, fetched_at, body, CASE WHEN regexp_full_match(json_extract_string(body, '$.fields.updated'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}\+1100') THEN try_strptime(left(json_extract_string(body, '$.fields.updated'), length(json_extract_string(body, '$.fields.updated')) - 5), '%Y-%m-%dT%H:%M:%S.%f') - INTERVAL 11 HOUR END AS updated_utc FROM v
), latest AS (
    SELECT k AS issue_key, arg_max(body, (updated_utc IS NOT NULL, updated_utc, fetched_at, fetch_id)) AS body
    FROM r GROUP BY k
)
SELECT json_extract_string(body, '$.fields.assignee.name') AS assignee,
       json_extract_string(body, '$.fields.priority.name') AS priority,
       count(DISTINCT issue_key) AS n_open
FROM latest
WHERE coalesce(json_type(body, '$.fields.resolutiondate'), 'NULL') = 'NULL'
GROUP BY 1, 2
