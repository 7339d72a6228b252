WITH {{payments_clean}}, {{behavior}}, {{registry}}, {{indicators}},
agg AS (
  SELECT risk_level,
         COUNT(*) AS n_customers,
         COUNT(*) FILTER (WHERE is_prioritized = 1) AS n_prioritized,
         CAST(round(SUM(CAST(total_due AS DECIMAL(38, 6))), 2) AS DOUBLE) AS total_due,
         CAST(round(SUM(CAST(prioritized_amount AS DECIMAL(38, 6))), 2) AS DOUBLE) AS prioritized_amount
  FROM ind GROUP BY risk_level
)
SELECT *, CAST(row_number() OVER (ORDER BY n_customers DESC, risk_level ASC) AS INTEGER) AS rank FROM agg
