WITH {{payments_clean}}, {{behavior}}
SELECT b.risk_level, COUNT(*) AS n_late_rows,
       quantile_cont(p.days_vs_due, 0.5) AS p50, quantile_cont(p.days_vs_due, 0.9) AS p90,
       quantile_cont(p.days_vs_due, 0.99) AS p99, MAX(p.days_vs_due) AS max_days_late
FROM pay p JOIN beh b ON p.customer_id = b.customer_id
WHERE p.days_vs_due > 0
GROUP BY b.risk_level
