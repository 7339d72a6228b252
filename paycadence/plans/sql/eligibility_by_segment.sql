WITH {{payments_clean}}, {{behavior}}, {{registry}}, {{indicators}}, {{invoices}}, {{reminders}},
l AS (
  SELECT 'risk_level' AS dimension, risk_level AS value, is_eligible FROM rem3
  UNION ALL SELECT 'contact_action', contact_action, is_eligible FROM rem3
  UNION ALL SELECT 'due_band', due_band, is_eligible FROM rem3
)
SELECT dimension, value, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE is_eligible = 1) AS n_eligible,
       round(100e0 * (COUNT(*) FILTER (WHERE is_eligible = 1)) / COUNT(*), 2) AS eligible_pct
FROM l GROUP BY dimension, value
