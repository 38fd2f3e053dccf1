-- High-water mark per project rendered as Noumea local minute text.
WITH f AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
    FROM issue_fetches
), v AS (
    SELECT *, json_extract_string(body, '$.key') AS k
    FROM f
    WHERE is_obj AND json_type(body, '$.key') = 'VARCHAR' AND json_extract_string(body, '$.key') <> ''
)
SELECT json_extract_string(body, '$.fields.project.key') AS project_key,
       strftime(max(CASE WHEN regexp_full_match(json_extract_string(body, '$.fields.updated'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}\+1100') THEN try_strptime(left(json_extract_string(body, '$.fields.updated'), length(json_extract_string(body, '$.fields.updated')) - 5), '%Y-%m-%dT%H:%M:%S.%f') - INTERVAL 11 HOUR END) + INTERVAL 11 HOUR, '%Y/%m/%d %H:%M') AS cursor_text
FROM v GROUP BY 1
