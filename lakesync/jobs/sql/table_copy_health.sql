-- Attempts, unverified attempts, last verified copy and staleness per catalog table.
WITH a AS (SELECT DISTINCT * FROM copy_attempts), v AS (
    SELECT *, coalesce(error_text IS NULL AND ended_at IS NOT NULL AND version_after IS NOT NULL
                AND (version_before IS NULL OR version_after > version_before), false) AS ok
    FROM a
), p AS (
    SELECT table_oid, count(*) AS n, count(*) FILTER (WHERE NOT ok) AS nu, max(started_at) FILTER (WHERE ok) AS lv FROM v GROUP BY 1
)
SELECT c.table_oid, c.table_schema, c.table_name, coalesce(p.n, 0) AS n_attempts, coalesce(p.nu, 0) AS n_unverified,
       p.lv AS last_verified_at, (epoch_us((SELECT max(started_at) FROM a)) - epoch_us(p.lv)) / 8.64e10 AS staleness_days
FROM source_catalog c LEFT JOIN p USING (table_oid)
