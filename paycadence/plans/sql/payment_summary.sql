WITH {{payments_clean}}
SELECT COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE n_critical_nulls > 0) AS n_rows_with_nulls,
       CAST(SUM(n_critical_nulls) AS BIGINT) AS n_null_fields,
       COUNT(*) FILTER (WHERE has_negative_amount = 1) AS n_negative,
       CAST(SUM(is_partial) AS BIGINT) AS n_partial,
       CAST(SUM(is_overpaid) AS BIGINT) AS n_overpaid,
       CAST(SUM(is_late) AS BIGINT) AS n_late,
       round(100e0 * SUM(is_late) / COUNT(*), 2) AS late_pct_all
FROM pay
