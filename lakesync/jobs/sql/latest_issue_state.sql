-- Latest version of each issue by its own update time, then fetch time, then fetch id.
WITH f AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
    FROM issue_fetches
), v AS (
    SELECT *, json_extract_string(body, '$.key') AS k
    FROM f
    WHERE is_obj AND json_type(body, '$.key') = 'VARCHAR' AND json_extract_string(body, '$.key') <> ''
), r AS (
    SELECT k, fetch_id, fetched_at, json_extract_string(body, '$.id') AS issue_id,
           json_extract_string(body, '$.fields.issuetype.name') AS issue_type,
           json_extract_string(body, '$.fields.status.name') AS status,
           CASE WHEN regexp_full_match(json_extract_string(body, '$.fields.updated'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}\+1100') THEN try_strptime(left(json_extract_string(body, '$.fields.updated'), length(json_extract_string(body, '$.fields.updated')) - 5), '%Y-%m-%dT%H:%M:%S.%f') - INTERVAL 11 HOUR END AS updated_utc
    FROM v
)
SELECT k AS issue_key,
       arg_max(fetch_id, (updated_utc IS NOT NULL, updated_utc, fetched_at, fetch_id)) AS fetch_id,
       arg_max(issue_id, (updated_utc IS NOT NULL, updated_utc, fetched_at, fetch_id)) AS issue_id,
       arg_max(issue_type, (updated_utc IS NOT NULL, updated_utc, fetched_at, fetch_id)) AS issue_type,
       arg_max(status, (updated_utc IS NOT NULL, updated_utc, fetched_at, fetch_id)) AS status,
       max(updated_utc) AS updated_utc,
       count(DISTINCT fetch_id) AS n_versions
FROM r GROUP BY k
