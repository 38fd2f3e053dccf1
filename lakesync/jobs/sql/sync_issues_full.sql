-- Full load of project OPS from its first run: latest fetch id per key, routed by type, Epic skipped.
WITH f AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
    FROM issue_fetches
), v AS (
    SELECT *, json_extract_string(body, '$.key') AS k
    FROM f
    WHERE is_obj AND json_type(body, '$.key') = 'VARCHAR' AND json_extract_string(body, '$.key') <> ''
), t AS (
    SELECT type_name, CASE WHEN count(*) OVER (PARTITION BY lower(base)) > 1 THEN base || '_' || type_id ELSE base END AS table_name
    FROM (
        SELECT type_id, type_name,
               CASE WHEN regexp_matches(c, '^[A-Za-z_]') THEN c ELSE '_' || c END || CASE WHEN is_subtask THEN '_subtask' ELSE '' END AS base
        FROM (SELECT *, regexp_replace(strip_accents(type_name), '[^A-Za-z0-9_]', '_', 'g') AS c FROM issue_types)
    )
), r AS (
    SELECT run_id FROM sync_runs WHERE project_key = 'OPS' ORDER BY started_at, run_id LIMIT 1
), w AS (
    SELECT k, max(fetch_id) AS fetch_id FROM v WHERE run_id IN (SELECT run_id FROM r) GROUP BY k
)
SELECT DISTINCT t.table_name, v.k AS issue_key, json_extract_string(v.body, '$.id') AS issue_id, CASE WHEN regexp_full_match(json_extract_string(v.body, '$.fields.updated'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}\+1100') THEN try_strptime(left(json_extract_string(v.body, '$.fields.updated'), length(json_extract_string(v.body, '$.fields.updated')) - 5), '%Y-%m-%dT%H:%M:%S.%f') - INTERVAL 11 HOUR END AS updated_utc
FROM w JOIN v USING (fetch_id) JOIN t ON t.type_name = json_extract_string(v.body, '$.fields.issuetype.name')
WHERE t.type_name <> 'Epic'
