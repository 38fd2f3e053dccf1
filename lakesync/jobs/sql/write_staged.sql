-- The published ledger: amounts as 32-bit floats, codes untouched.
SELECT entry_id, CAST(amount AS FLOAT) AS amount, account_code FROM ledger_lines
