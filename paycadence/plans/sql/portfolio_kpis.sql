WITH {{payments_clean}}, {{behavior}}, {{registry}}, {{indicators}}
SELECT COUNT(*) AS n_customers,
       COUNT(*) FILTER (WHERE is_registered = 1) AS n_registered,
       COUNT(*) FILTER (WHERE is_registered = 0) AS n_unregistered,
       round(100e0 * (COUNT(*) FILTER (WHERE is_registered = 1)) / COUNT(*), 2) AS registered_pct,
       COUNT(*) FILTER (WHERE is_prioritized = 1) AS n_prioritized,
       CAST(round(SUM(CAST(prioritized_amount AS DECIMAL(38, 6))), 2) AS DOUBLE) AS prioritized_amount,
       COUNT(*) FILTER (WHERE risk_level = 'high') AS n_high_risk,
       COUNT(*) FILTER (WHERE risk_level = 'medium') AS n_medium_risk
FROM ind
