WITH {{payments_clean}},
r AS (
  SELECT customer_id, contract_id, COUNT(*) AS n_rows,
         COUNT(*) FILTER (WHERE timing_status <> 'no_payment') AS n_valid,
         CAST(SUM(is_late) AS BIGINT) AS n_late,
         AVG(days_vs_due) FILTER (WHERE days_vs_due > 0) AS avg_late,
         MAX(days_late) AS max_late,
         SUM(CAST(amount_due AS DECIMAL(38, 6))) AS sum_due,
         SUM(CAST(amount_paid AS DECIMAL(38, 6))) AS sum_paid
  FROM pay GROUP BY customer_id, contract_id
),
m AS (
  SELECT customer_id, contract_id, n_rows, n_valid, n_late,
         COALESCE(round(100e0 * n_late / NULLIF(n_valid, 0), 2), 0.0) + 0e0 AS late_pct,
         COALESCE(round(avg_late, 2), 0.0) + 0e0 AS avg_days_late,
         COALESCE(max_late, 0.0) AS max_days_late,
         CAST(round(sum_due, 2) AS DOUBLE) AS total_due,
         CAST(round(sum_paid, 2) AS DOUBLE) AS total_paid
  FROM r
)
SELECT *, CASE WHEN n_valid = 0 THEN 'unknown'
               WHEN late_pct >= 30 OR max_days_late >= 30 THEN 'high'
               WHEN late_pct >= 10 OR avg_days_late >= 5 OR max_days_late >= 10 THEN 'medium'
               ELSE 'low' END AS risk_level
FROM m
