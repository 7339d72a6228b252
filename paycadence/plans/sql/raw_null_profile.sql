WITH pc AS (SELECT COUNT(COLUMNS(*)) FROM instalment_payments),
rc AS (SELECT COUNT(COLUMNS(*)) FROM applicants),
p AS (UNPIVOT pc ON COLUMNS(*) INTO NAME column_name VALUE n_present),
r AS (UNPIVOT rc ON COLUMNS(*) INTO NAME column_name VALUE n_present),
u AS (
  SELECT 'instalment_payments' AS source, column_name, (SELECT COUNT(*) FROM instalment_payments) AS n_rows, n_present FROM p
  UNION ALL
  SELECT 'applicants', column_name, (SELECT COUNT(*) FROM applicants), n_present FROM r
)
SELECT source, column_name, n_rows, n_rows - n_present AS n_null, 100e0 * (n_rows - n_present) / n_rows AS null_pct FROM u
