WITH {{payments_clean}}, {{behavior}}, {{registry}}, {{indicators}}, {{invoices}}, {{reminders}}, {{decisions}}, {{recommend}},
ids AS (
  SELECT SK_ID_CURR AS customer_id FROM applicants WHERE SK_ID_CURR IS NOT NULL
  UNION SELECT customer_id FROM beh
  UNION SELECT customer_id FROM inv WHERE customer_id IS NOT NULL
),
oi AS (SELECT customer_id, COUNT(*) AS n, SUM(CAST(amount AS DECIMAL(38, 6))) AS s FROM inv WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT i.customer_id,
       i.customer_id IN (SELECT SK_ID_CURR FROM applicants WHERE SK_ID_CURR IS NOT NULL) AS in_registry,
       b.customer_id IS NOT NULL AS has_payments,
       COALESCE(oi.n, 0) AS n_open_invoices,
       COALESCE(CAST(round(oi.s, 2) AS DOUBLE), 0.0) AS open_amount,
       b.risk_level, b.payment_profile, b.late_pct, d.contact_channel, r.final_priority, r.final_action
FROM ids i
LEFT JOIN beh b ON i.customer_id = b.customer_id
LEFT JOIN ind d ON i.customer_id = d.customer_id
LEFT JOIN oi ON i.customer_id = oi.customer_id
LEFT JOIN rec2 r ON i.customer_id = r.customer_id
