-- Tables of compta minus the excluded names.
SELECT table_oid, table_name FROM source_catalog WHERE table_schema = 'compta' AND table_name NOT IN ('audit', 'Budget_Lignes')
