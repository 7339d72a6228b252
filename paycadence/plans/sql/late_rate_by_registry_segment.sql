WITH {{payments_clean}}, {{behavior}}, {{registry}}, {{indicators}},
g AS (SELECT * FROM ind WHERE is_registered = 1),
l AS (
  SELECT 'contract_type' AS dimension, contract_type AS value, n_valid, n_late, risk_level FROM g
  UNION ALL SELECT 'gender', gender, n_valid, n_late, risk_level FROM g
  UNION ALL SELECT 'income_type', income_type, n_valid, n_late, risk_level FROM g
  UNION ALL SELECT 'education', education, n_valid, n_late, risk_level FROM g
  UNION ALL SELECT 'family_status', family_status, n_valid, n_late, risk_level FROM g
  UNION ALL SELECT 'housing', housing, n_valid, n_late, risk_level FROM g
  UNION ALL SELECT 'occupation', occupation, n_valid, n_late, risk_level FROM g
  UNION ALL SELECT 'age_band', age_band, n_valid, n_late, risk_level FROM g
  UNION ALL SELECT 'income_band', income_band, n_valid, n_late, risk_level FROM g
)
SELECT dimension, value, COUNT(*) AS n_customers, CAST(SUM(n_valid) AS BIGINT) AS n_valid,
       CAST(SUM(n_late) AS BIGINT) AS n_late,
       COALESCE(round(100e0 * SUM(n_late) / NULLIF(SUM(n_valid), 0), 2), 0.0) + 0e0 AS pooled_late_pct,
       COUNT(*) FILTER (WHERE risk_level = 'high') AS n_high_risk
FROM l GROUP BY dimension, value
