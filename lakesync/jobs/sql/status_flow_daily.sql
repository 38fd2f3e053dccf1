-- Issues per status at the end of every day, each looked up in its change history.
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
), x AS (
    SELECT issue_key, json_extract_string(body, '$.fields.project.key') AS project_key, json_extract_string(body, '$.fields.status.name') AS status,
           json_extract_string(body, '$.fields.assignee.name') AS assignee, CASE WHEN regexp_full_match(json_extract_string(body, '$.fields.created'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}\+1100') THEN try_strptime(left(json_extract_string(body, '$.fields.created'), length(json_extract_string(body, '$.fields.created')) - 5), '%Y-%m-%dT%H:%M:%S.%f') - INTERVAL 11 HOUR END AS created_utc
    FROM latest
), c AS (SELECT *, (changed_at, history_id, item_no) AS turn FROM items WHERE changed_at IS NOT NULL AND field IN ('status', 'assignee'))
, d AS (SELECT CAST(unnest(generate_series(DATE '2025-01-06', DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS day
), s AS (
    SELECT x.project_key, d.day, x.issue_key, any_value(x.status) AS now, count(c.turn) AS n,
           max(struct_pack(t := c.turn, s := c.to_string)) FILTER (WHERE c.changed_at < d.day + 1) AS past,
           min(struct_pack(t := c.turn, s := c.from_string)) AS first
    FROM x JOIN d ON x.created_utc < d.day + 1 LEFT JOIN c ON c.issue_key = x.issue_key AND c.field = 'status'
    WHERE x.project_key IS NOT NULL GROUP BY 1, 2, 3
)
SELECT project_key, day, CASE WHEN n = 0 THEN now WHEN past IS NOT NULL THEN past.s ELSE first.s END AS status, count(*) AS n_issues
FROM s GROUP BY 1, 2, 3
