-- Warehouse copies whose lower-cased column-name set differs from the source's.
WITH s AS (SELECT DISTINCT table_oid, lower(column_name) AS name FROM source_columns),
k AS (SELECT table_oid, 'ods_' || lower(table_schema) AS dataset, table_name FROM source_catalog),
t AS (SELECT DISTINCT k.table_oid, lower(tc.column_name) AS name FROM target_columns tc JOIN k USING (dataset, table_name)),
d AS (
    SELECT table_oid, bool_or(in_s IS NULL OR in_t IS NULL) AS drift
    FROM (SELECT table_oid, name, true AS in_s FROM s WHERE table_oid IN (SELECT table_oid FROM t)) a
    FULL JOIN (SELECT table_oid, name, true AS in_t FROM t) b USING (table_oid, name)
    GROUP BY table_oid
)
SELECT d.table_oid, k.dataset, k.table_name, CASE WHEN drift THEN 'recreate' ELSE 'keep' END AS action
FROM d JOIN k USING (table_oid)
