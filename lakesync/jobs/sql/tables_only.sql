-- Tables of compta on the include list (which overrides the exclude list).
SELECT table_oid, table_name FROM source_catalog WHERE table_schema = 'compta' AND table_name IN ('accounts', 'audit', 'Budget_Lignes')
