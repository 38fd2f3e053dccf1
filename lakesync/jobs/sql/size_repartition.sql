-- Output partitions from the source size, 9 MiB each.
SELECT table_oid, table_schema, table_name, total_bytes,
       CASE WHEN total_bytes > 0 THEN CAST(ceil(total_bytes / 9437184.0) AS BIGINT) END AS partitions
FROM source_catalog
