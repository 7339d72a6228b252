SELECT 'instalment_payments' AS source, COUNT(*) AS n_rows, 8 AS n_columns FROM instalment_payments
UNION ALL SELECT 'applicants', COUNT(*), 46 FROM applicants
