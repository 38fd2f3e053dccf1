-- Run outcomes, durations, gaps and landed fetches per project.
WITH g AS (
    SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS secs,
           (epoch_us(started_at) - epoch_us(lag(started_at) OVER (PARTITION BY project_key ORDER BY started_at, run_id))) / 3.6e9 AS gap
    FROM sync_runs
), l AS (
    SELECT s.project_key, count(DISTINCT f.fetch_id) AS n_landed FROM issue_fetches f JOIN sync_runs s USING (run_id) GROUP BY 1
)
SELECT g.project_key, count(*) AS n_runs, count(*) FILTER (WHERE status = 'succeeded') AS n_succeeded,
       count(*) FILTER (WHERE status = 'failed') AS n_failed, count(*) FILTER (WHERE status = 'crashed') AS n_crashed,
       avg(secs) AS avg_seconds, max(gap) AS max_gap_hours, coalesce(any_value(l.n_landed), 0) AS n_landed
FROM g LEFT JOIN l USING (project_key) GROUP BY g.project_key
