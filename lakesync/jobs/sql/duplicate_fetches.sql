-- Per run: rows, replayed rows, and keys landed under two or more fetch ids.
WITH k AS (
    SELECT run_id, count(*) FILTER (WHERE n >= 2) AS n_repeated_keys
    FROM (SELECT run_id, issue_key, count(DISTINCT fetch_id) AS n FROM issue_fetches WHERE issue_key IS NOT NULL GROUP BY 1, 2)
    GROUP BY run_id
)
SELECT f.run_id, count(*) AS n_rows, count(*) - count(DISTINCT fetch_id) AS n_replayed,
       coalesce(any_value(k.n_repeated_keys), 0) AS n_repeated_keys
FROM issue_fetches f LEFT JOIN k USING (run_id) GROUP BY f.run_id
