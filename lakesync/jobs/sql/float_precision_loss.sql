-- Ledger values the 32-bit float cast changes.
WITH c AS (
    SELECT entry_id, 'ref_number' AS column_name, CAST(ref_number AS VARCHAR) AS original, CAST(CAST(ref_number AS FLOAT) AS DOUBLE) AS as_float, CAST(ref_number AS DOUBLE) AS x FROM ledger_lines WHERE ref_number IS NOT NULL
    UNION ALL
    SELECT entry_id, 'amount', CAST(amount AS VARCHAR), CAST(CAST(amount AS FLOAT) AS DOUBLE), CAST(amount AS DOUBLE) FROM ledger_lines WHERE amount IS NOT NULL
    UNION ALL
    SELECT entry_id, 'vat_rate', CAST(vat_rate AS VARCHAR), CAST(CAST(vat_rate AS FLOAT) AS DOUBLE), CAST(vat_rate AS DOUBLE) FROM ledger_lines WHERE vat_rate IS NOT NULL
)
SELECT entry_id, column_name, original, as_float, abs(as_float - x) AS abs_error FROM c WHERE as_float <> x
