WITH {{payments_clean}},
p AS (
  SELECT customer_id, CAST(floor(raw_due_day / 30) AS BIGINT) AS period,
         COUNT(*) FILTER (WHERE timing_status <> 'no_payment') AS v, SUM(is_late) AS l
  FROM pay WHERE raw_due_day IS NOT NULL GROUP BY 1, 2
),
w AS (
  SELECT a.customer_id, a.period, a.v AS own_valid, SUM(b.v) AS n_valid_12, SUM(b.l) AS n_late_12
  FROM p a JOIN p b ON a.customer_id = b.customer_id AND b.period BETWEEN a.period - 11 AND a.period
  GROUP BY a.customer_id, a.period, a.v
)
SELECT customer_id, period, CAST(n_valid_12 AS BIGINT) AS n_valid_12, CAST(n_late_12 AS BIGINT) AS n_late_12,
       round(100e0 * n_late_12 / n_valid_12, 2) + 0e0 AS rolling_late_pct
FROM w WHERE own_valid > 0
