-- Open issues per project at the end of each day of the period.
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
), x AS (
    SELECT issue_key, json_extract_string(body, '$.fields.project.key') AS project_key,
           CASE WHEN regexp_full_match(json_extract_string(body, '$.fields.created'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}\+1100') THEN try_strptime(left(json_extract_string(body, '$.fields.created'), length(json_extract_string(body, '$.fields.created')) - 5), '%Y-%m-%dT%H:%M:%S.%f') - INTERVAL 11 HOUR END AS created_utc, CASE WHEN regexp_full_match(json_extract_string(body, '$.fields.resolutiondate'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}\+1100') THEN try_strptime(left(json_extract_string(body, '$.fields.resolutiondate'), length(json_extract_string(body, '$.fields.resolutiondate')) - 5), '%Y-%m-%dT%H:%M:%S.%f') - INTERVAL 11 HOUR END AS resolved_utc
    FROM latest
), d AS (
    SELECT CAST(unnest(generate_series(TIMESTAMP '2025-01-06', TIMESTAMP '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS day
), p AS (SELECT DISTINCT project_key FROM x WHERE project_key IS NOT NULL)
SELECT p.project_key, d.day,
       (SELECT count(*) FROM x WHERE x.project_key = p.project_key AND x.created_utc IS NOT NULL
          AND x.created_utc < d.day + INTERVAL 1 DAY
          AND (x.resolved_utc IS NULL OR x.resolved_utc >= d.day + INTERVAL 1 DAY)) AS n_open
FROM p, d
