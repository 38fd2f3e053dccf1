-- One row per changelog item, taken from the largest fetch id.
WITH f AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
    FROM issue_fetches
), v AS (
    SELECT *, json_extract_string(body, '$.key') AS k
    FROM f
    WHERE is_obj AND json_type(body, '$.key') = 'VARCHAR' AND json_extract_string(body, '$.key') <> ''
), h AS (
    SELECT fetch_id, k, unnest(CAST(json_extract(body, '$.changelog.histories') AS JSON[])) AS h FROM v
), i AS (
    SELECT fetch_id, k, json_extract_string(h, '$.id') AS history_id, CASE WHEN regexp_full_match(json_extract_string(h, '$.created'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}\+1100') THEN try_strptime(left(json_extract_string(h, '$.created'), length(json_extract_string(h, '$.created')) - 5), '%Y-%m-%dT%H:%M:%S.%f') - INTERVAL 11 HOUR END AS changed_at,
           json_extract_string(h, '$.author.name') AS author,
           unnest(CAST(json_extract(h, '$.items') AS JSON[])) AS item,
           generate_subscripts(CAST(json_extract(h, '$.items') AS JSON[]), 1) AS item_no
    FROM h
), items AS (
    SELECT k AS issue_key, history_id, CAST(item_no AS INTEGER) AS item_no,
           arg_max(changed_at, fetch_id) AS changed_at, arg_max(author, fetch_id) AS author,
           arg_max(json_extract_string(item, '$.field'), fetch_id) AS field,
           arg_max(json_extract_string(item, '$.fromString'), fetch_id) AS from_string,
           arg_max(json_extract_string(item, '$.toString'), fetch_id) AS to_string
    FROM i GROUP BY 1, 2, 3
)
SELECT * FROM items
