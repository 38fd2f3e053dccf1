-- The first slice has no label; appended rows keep theirs.
SELECT entry_id, account_code, amount, CASE WHEN booked_at < TIMESTAMP '2025-04-01 00:00:00' THEN NULL ELSE label END AS label
FROM ledger_lines
