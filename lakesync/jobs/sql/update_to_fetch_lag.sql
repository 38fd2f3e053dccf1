-- Update-to-landing lag per project.
WITH f AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
    FROM issue_fetches
), v AS (
    SELECT *, json_extract_string(body, '$.key') AS k
    FROM f
    WHERE is_obj AND json_type(body, '$.key') = 'VARCHAR' AND json_extract_string(body, '$.key') <> ''
), r AS (
    SELECT DISTINCT fetch_id, json_extract_string(body, '$.fields.project.key') AS project_key,
           (epoch_us(fetched_at) - epoch_us(CASE WHEN regexp_full_match(json_extract_string(body, '$.fields.updated'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}\+1100') THEN try_strptime(left(json_extract_string(body, '$.fields.updated'), length(json_extract_string(body, '$.fields.updated')) - 5), '%Y-%m-%dT%H:%M:%S.%f') - INTERVAL 11 HOUR END)) / 1e6 AS lag
    FROM v
)
SELECT project_key, count(*) AS n, avg(lag) AS avg_lag_s, max(lag) AS max_lag_s, min(lag) AS min_lag_s
FROM r WHERE lag IS NOT NULL GROUP BY 1
