WITH {{payments_clean}}, {{behavior}}
SELECT COUNT(*) AS n_customers,
       CAST(round(SUM(CAST(total_due AS DECIMAL(38, 6))), 2) AS DOUBLE) AS total_due,
       CAST(round(SUM(CAST(total_paid AS DECIMAL(38, 6))), 2) AS DOUBLE) AS total_paid,
       CAST(round(SUM(CAST(balance AS DECIMAL(38, 6))), 2) AS DOUBLE) AS balance,
       CAST(SUM(n_partial) AS BIGINT) AS n_partial,
       CAST(SUM(n_overpaid) AS BIGINT) AS n_overpaid,
       CAST(SUM(n_rows_with_nulls) AS BIGINT) AS n_rows_with_nulls
FROM beh
