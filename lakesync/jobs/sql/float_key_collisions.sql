-- Float values reached by two or more distinct reference numbers.
WITH r AS (SELECT ref_number, count(*) AS n FROM ledger_lines WHERE ref_number IS NOT NULL GROUP BY 1)
SELECT CAST(CAST(ref_number AS FLOAT) AS DOUBLE) AS as_float, count(*) AS n_distinct, sum(n) AS n_rows,
       min(ref_number) AS min_ref, max(ref_number) AS max_ref
FROM r GROUP BY 1 HAVING count(*) >= 2
