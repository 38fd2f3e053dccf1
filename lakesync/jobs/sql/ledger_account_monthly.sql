-- Monthly totals per account code as stored.
SELECT account_code, CAST(date_trunc('month', booked_at) AS DATE) AS month, count(*) AS n_lines,
       count(*) FILTER (WHERE amount IS NULL) AS n_null_amount, CAST(sum(amount) AS DECIMAL(22, 2)) AS total_amount
FROM ledger_lines GROUP BY 1, 2
