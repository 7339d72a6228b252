WITH {{payments_clean}}, {{behavior}},
r AS (
  SELECT customer_id, risk_level,
    list_filter([
      CASE WHEN n_valid = 0 THEN 'no_valid_payments' END,
      CASE WHEN late_pct >= 30 THEN 'late_pct_ge_30' END,
      CASE WHEN max_days_late >= 30 THEN 'max_days_late_ge_30' END,
      CASE WHEN late_pct >= 10 THEN 'late_pct_ge_10' END,
      CASE WHEN avg_days_late >= 5 THEN 'avg_days_late_ge_5' END,
      CASE WHEN max_days_late >= 10 THEN 'max_days_late_ge_10' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM beh
)
SELECT customer_id, risk_level, reasons,
       CASE WHEN len(reasons) = 0 THEN 'none' ELSE array_to_string(reasons, ', ') END AS reason_text
FROM r
