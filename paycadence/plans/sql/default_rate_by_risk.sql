WITH {{payments_clean}}, {{behavior}}, {{registry}}, {{indicators}}
SELECT risk_level, COUNT(*) AS n_customers, COUNT(past_default) AS n_labelled,
       COUNT(*) FILTER (WHERE past_default = 1) AS n_past_default,
       round(100e0 * (COUNT(*) FILTER (WHERE past_default = 1)) / NULLIF(COUNT(past_default), 0), 2) AS default_pct
FROM ind WHERE is_registered = 1
GROUP BY risk_level
