WITH {{payments_clean}},
b AS (
  SELECT customer_id,
         COUNT(*) FILTER (WHERE timing_status <> 'no_payment') AS n_valid,
         COALESCE(round(100e0 * SUM(is_late) / NULLIF(COUNT(*) FILTER (WHERE timing_status <> 'no_payment'), 0), 2), 0.0) AS late_pct,
         COALESCE(round(AVG(days_vs_due) FILTER (WHERE days_vs_due > 0), 2), 0.0) AS avg_late,
         COALESCE(MAX(days_late), 0.0) AS max_late
  FROM pay WHERE raw_due_day < -365 GROUP BY 1
),
br AS (
  SELECT customer_id,
    CASE WHEN n_valid = 0 THEN 'unknown'
         WHEN late_pct >= 30 OR max_late >= 30 THEN 'high'
         WHEN late_pct >= 10 OR avg_late >= 5 OR max_late >= 10 THEN 'medium'
         ELSE 'low' END AS risk_before
  FROM b
),
a AS (
  SELECT customer_id, COUNT(*) FILTER (WHERE timing_status <> 'no_payment') AS v, SUM(is_late) AS l
  FROM pay WHERE raw_due_day >= -365 GROUP BY 1
  HAVING COUNT(*) FILTER (WHERE timing_status <> 'no_payment') > 0
),
j AS (SELECT a.*, COALESCE(br.risk_before, 'none') AS risk_before FROM a LEFT JOIN br ON a.customer_id = br.customer_id)
SELECT risk_before, COUNT(*) AS n_customers, CAST(SUM(v) AS BIGINT) AS n_valid_after, CAST(SUM(l) AS BIGINT) AS n_late_after,
       round(100e0 * SUM(l) / SUM(v), 2) AS late_pct_after,
       round(100e0 * (COUNT(*) FILTER (WHERE l > 0)) / COUNT(*), 2) AS pct_customers_late
FROM j GROUP BY risk_before
