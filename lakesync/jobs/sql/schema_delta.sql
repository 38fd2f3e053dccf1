-- Column names added at the source and removed from it, per table with a warehouse copy.
WITH s AS (
    SELECT DISTINCT c.table_oid, lower(c.column_name) AS name FROM source_columns c
), t AS (
    SELECT DISTINCT k.table_oid, lower(tc.column_name) AS name
    FROM target_columns tc JOIN source_catalog k ON tc.dataset = 'ods_' || lower(k.table_schema) AND tc.table_name = k.table_name
)
SELECT o.table_oid,
       coalesce(list_sort(list(s.name) FILTER (WHERE s.name IS NOT NULL AND s.name NOT IN (SELECT name FROM t t2 WHERE t2.table_oid = o.table_oid))), []) AS added,
       coalesce((SELECT list_sort(list(t3.name)) FROM t t3 WHERE t3.table_oid = o.table_oid AND t3.name NOT IN (SELECT name FROM s s2 WHERE s2.table_oid = o.table_oid)), []) AS removed
FROM (SELECT DISTINCT table_oid FROM t) o LEFT JOIN s USING (table_oid)
GROUP BY o.table_oid
