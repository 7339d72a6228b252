WITH {{payments_clean}},
p AS (SELECT *, CASE WHEN raw_due_day < -365 THEN 'earlier' ELSE 'recent' END AS part FROM pay WHERE raw_due_day IS NOT NULL),
r AS (
  SELECT customer_id, part,
         COUNT(*) FILTER (WHERE timing_status <> 'no_payment') AS n_valid,
         COALESCE(round(100e0 * SUM(is_late) / NULLIF(COUNT(*) FILTER (WHERE timing_status <> 'no_payment'), 0), 2), 0.0) AS late_pct,
         COALESCE(round(AVG(days_vs_due) FILTER (WHERE days_vs_due > 0), 2), 0.0) AS avg_late,
         COALESCE(MAX(days_late), 0.0) AS max_late
  FROM p GROUP BY 1, 2
),
k AS (
  SELECT customer_id, part,
    CASE WHEN n_valid = 0 THEN 'unknown'
         WHEN late_pct >= 30 OR max_late >= 30 THEN 'high'
         WHEN late_pct >= 10 OR avg_late >= 5 OR max_late >= 10 THEN 'medium'
         ELSE 'low' END AS risk
  FROM r
),
c AS (
  SELECT customer_id,
         COALESCE(MAX(risk) FILTER (WHERE part = 'earlier'), 'none') AS risk_earlier,
         COALESCE(MAX(risk) FILTER (WHERE part = 'recent'), 'none') AS risk_recent
  FROM k GROUP BY customer_id
)
SELECT risk_earlier, risk_recent, COUNT(*) AS n_customers FROM c GROUP BY 1, 2
