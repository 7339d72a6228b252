WITH {{payments_clean}}, {{behavior}}, {{registry}}, {{indicators}}, {{invoices}}, {{reminders}}, {{decisions}}, {{recommend}},
l AS (
  SELECT 'clean_payments.timing_status' AS label_column, timing_status AS value FROM pay
  UNION ALL SELECT 'clean_payments.amount_status', amount_status FROM pay
  UNION ALL SELECT 'customer_behavior.risk_level', risk_level FROM beh
  UNION ALL SELECT 'customer_behavior.payment_profile', payment_profile FROM beh
  UNION ALL SELECT 'customer_indicators.registry_status', registry_status FROM ind
  UNION ALL SELECT 'customer_indicators.contact_priority', contact_priority FROM ind
  UNION ALL SELECT 'customer_indicators.contact_action', contact_action FROM ind
  UNION ALL SELECT 'reminder_base.eligibility_status', eligibility_status FROM rem3
  UNION ALL SELECT 'recommend_contacts.final_priority', final_priority FROM rec2
  UNION ALL SELECT 'recommend_contacts.automation_status', automation_status FROM rec2
  UNION ALL SELECT 'recommend_contacts.final_action', final_action FROM rec2
),
c AS (SELECT label_column, value, COUNT(*) AS n_rows FROM l GROUP BY 1, 2)
SELECT label_column, value, n_rows, 100e0 * n_rows / SUM(n_rows) OVER (PARTITION BY label_column) AS share_pct,
       CAST(row_number() OVER (PARTITION BY label_column ORDER BY n_rows DESC, value ASC NULLS LAST) AS INTEGER) AS rank
FROM c
