-- Rows of the copied ledger table, and landed rows per sync run.
SELECT 'table' AS kind, 'ledger_lines' AS subject, count(*) AS n FROM ledger_lines
UNION ALL
SELECT 'run', CAST(s.run_id AS VARCHAR), count(f.run_id) FROM sync_runs s LEFT JOIN issue_fetches f USING (run_id) GROUP BY s.run_id
