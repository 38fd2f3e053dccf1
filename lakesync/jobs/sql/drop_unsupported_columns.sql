-- Columns kept for a copy: binary, array and map columns dropped.
SELECT DISTINCT c.table_oid, s.table_name, c.column_name, c.ordinal, c.data_type
FROM source_columns c JOIN source_catalog s USING (table_oid)
WHERE NOT (lower(trim(c.data_type)) = 'binary' OR lower(trim(c.data_type)) LIKE 'array<%' OR lower(trim(c.data_type)) LIKE 'map<%')
