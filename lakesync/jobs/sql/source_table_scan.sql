-- The whole ledger table, every column as stored.
SELECT * FROM ledger_lines
