-- Issues resolved after their due date, or still open after it on 2025-06-30.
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
    SELECT issue_key,
           CASE WHEN regexp_full_match(json_extract_string(body, '$.fields.duedate'), '\d{4}-\d{2}-\d{2}')
                THEN CAST(try_strptime(json_extract_string(body, '$.fields.duedate'), '%Y-%m-%d') AS DATE) END AS due,
           CAST(CASE WHEN regexp_full_match(json_extract_string(body, '$.fields.resolutiondate'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}\+1100') THEN try_strptime(left(json_extract_string(body, '$.fields.resolutiondate'), length(json_extract_string(body, '$.fields.resolutiondate')) - 5), '%Y-%m-%dT%H:%M:%S.%f') - INTERVAL 11 HOUR END AS DATE) AS resolved_on
    FROM latest
)
SELECT issue_key, due, resolved_on, CAST(coalesce(resolved_on, DATE '2025-06-30') - due AS INTEGER) AS days_late
FROM x WHERE due IS NOT NULL AND (resolved_on > due OR (resolved_on IS NULL AND DATE '2025-06-30' > due))
