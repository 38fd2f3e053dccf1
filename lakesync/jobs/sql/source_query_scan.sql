-- Ledger lines booked from April 2025 on, values untouched.
SELECT entry_id, account_code, amount FROM ledger_lines WHERE booked_at >= TIMESTAMP '2025-04-01 00:00:00'
