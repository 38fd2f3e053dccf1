-- Status and assignee at each instant at which one of them may change; equal neighbours are one period.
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
, p AS (
    SELECT issue_key, created_utc AS moment FROM x WHERE created_utc IS NOT NULL
    UNION SELECT c.issue_key, c.changed_at FROM c JOIN x USING (issue_key) WHERE c.changed_at > x.created_utc
), s AS (
    SELECT p.issue_key, p.moment,
           CASE WHEN count(c.turn) FILTER (WHERE c.field = 'status') = 0 THEN any_value(x.status) WHEN count(c.turn) FILTER (WHERE c.field = 'status' AND c.changed_at <= p.moment) > 0 THEN (max(struct_pack(t := c.turn, s := c.to_string)) FILTER (WHERE c.field = 'status' AND c.changed_at <= p.moment)).s ELSE (min(struct_pack(t := c.turn, s := c.from_string)) FILTER (WHERE c.field = 'status')).s END AS status,
           CASE WHEN count(c.turn) FILTER (WHERE c.field = 'assignee') = 0 THEN any_value(x.assignee) WHEN count(c.turn) FILTER (WHERE c.field = 'assignee' AND c.changed_at <= p.moment) > 0 THEN (max(struct_pack(t := c.turn, s := c.to_string)) FILTER (WHERE c.field = 'assignee' AND c.changed_at <= p.moment)).s ELSE (min(struct_pack(t := c.turn, s := c.from_string)) FILTER (WHERE c.field = 'assignee')).s END AS assignee
    FROM p JOIN x USING (issue_key) LEFT JOIN c ON c.issue_key = p.issue_key GROUP BY 1, 2
), k AS (
    SELECT *, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w OR assignee IS DISTINCT FROM lag(assignee) OVER w AS starts
    FROM s WINDOW w AS (PARTITION BY issue_key ORDER BY moment)
)
SELECT issue_key, moment AS valid_from, lead(moment) OVER (PARTITION BY issue_key ORDER BY moment) AS valid_to, status, assignee FROM k WHERE starts
