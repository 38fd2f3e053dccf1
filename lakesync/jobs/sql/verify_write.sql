-- Copies whose target exists afterwards with a new or later version, without error.
SELECT DISTINCT attempt_id, table_oid,
       coalesce(version_after IS NOT NULL AND (version_before IS NULL OR version_after > version_before) AND error_text IS NULL, false) AS verified
FROM copy_attempts
