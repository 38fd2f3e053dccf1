-- Tables and views of schema compta.
SELECT table_oid, table_name, table_type FROM source_catalog WHERE table_schema = 'compta'
