-- Top-level decimals of the ledger as 32-bit floats.
SELECT entry_id, CAST(ref_number AS FLOAT) AS ref_number, CAST(amount AS FLOAT) AS amount, CAST(vat_rate AS FLOAT) AS vat_rate
FROM ledger_lines
