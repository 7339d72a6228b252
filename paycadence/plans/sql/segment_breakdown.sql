WITH {{payments_clean}}, {{behavior}}, {{registry}}, {{indicators}},
l AS (
  SELECT 'risk_level' AS dimension, risk_level AS value, is_prioritized, prioritized_amount FROM ind
  UNION ALL SELECT 'payment_profile', payment_profile, is_prioritized, prioritized_amount FROM ind
  UNION ALL SELECT 'registry_status', registry_status, is_prioritized, prioritized_amount FROM ind
  UNION ALL SELECT 'contact_priority', contact_priority, is_prioritized, prioritized_amount FROM ind
  UNION ALL SELECT 'contact_action', contact_action, is_prioritized, prioritized_amount FROM ind
  UNION ALL SELECT 'business_group', business_group, is_prioritized, prioritized_amount FROM ind
  UNION ALL SELECT 'age_band', age_band, is_prioritized, prioritized_amount FROM ind
  UNION ALL SELECT 'income_band', income_band, is_prioritized, prioritized_amount FROM ind
  UNION ALL SELECT 'contact_channel', contact_channel, is_prioritized, prioritized_amount FROM ind
  UNION ALL SELECT 'all', 'all', is_prioritized, prioritized_amount FROM ind
)
SELECT dimension, value, COUNT(*) AS n_customers, COUNT(*) FILTER (WHERE is_prioritized = 1) AS n_prioritized,
       CAST(round(SUM(CAST(prioritized_amount AS DECIMAL(38, 6))), 2) AS DOUBLE) AS prioritized_amount,
       100e0 * COUNT(*) / (SELECT COUNT(*) FROM ind) AS share_pct
FROM l GROUP BY dimension, value
