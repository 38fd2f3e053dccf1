-- The ledger written in two slices reads back whole.
SELECT entry_id, amount FROM ledger_lines
