-- Target rows (runs before the cut) whose key is null or not changed by later runs.
WITH r AS (SELECT f.*, s.started_at FROM issue_fetches f JOIN sync_runs s USING (run_id)),
t AS (SELECT DISTINCT fetch_id, issue_key FROM r WHERE started_at < TIMESTAMP '2025-04-01 00:00:00'),
c AS (SELECT DISTINCT issue_key FROM r WHERE started_at >= TIMESTAMP '2025-04-01 00:00:00' AND issue_key IS NOT NULL)
SELECT fetch_id, issue_key FROM t WHERE issue_key IS NULL OR issue_key NOT IN (SELECT issue_key FROM c)
