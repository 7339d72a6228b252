rem AS (
  SELECT
    v.invoice_id, v.customer_id, v.due_date, v.amount,
    CAST(v.due_date - DATE '2026-03-02' AS INTEGER) AS days_to_due,
    COALESCE(i.risk_level, 'unknown') AS risk_level,
    i.payment_profile,
    COALESCE(i.registry_status, 'unregistered') AS registry_status,
    COALESCE(i.contact_channel, 'unavailable') AS contact_channel,
    i.contact_priority,
    COALESCE(i.is_prioritized, 0) AS is_prioritized,
    COALESCE(i.is_registered, 0) AS is_registered,
    i.contact_action, i.business_group, i.avg_days_late, i.max_days_late,
    i.late_pct, i.n_rows, i.n_valid, i.total_due, i.total_paid
  FROM inv v LEFT JOIN ind i ON v.customer_id = i.customer_id
  WHERE v.customer_id IS NOT NULL
),
rem2 AS (
  SELECT *,
    CASE WHEN days_to_due IS NULL OR days_to_due > 5 THEN '6_plus_days'
         WHEN days_to_due <= 1 THEN 'within_1_day'
         WHEN days_to_due <= 3 THEN '2_3_days'
         ELSE '4_5_days' END AS due_band,
    CASE WHEN contact_priority IN ('top', 'high') THEN 'high'
         WHEN contact_priority = 'medium' THEN 'medium'
         WHEN contact_priority = 'review' THEN 'review_first' ELSE 'low' END AS send_urgency,
    CASE WHEN registry_status = 'unregistered' THEN 'unregistered'
         WHEN contact_channel IN ('unidentified', 'unavailable') THEN 'no_channel'
         WHEN risk_level = 'unknown' THEN 'unknown_risk'
         WHEN days_to_due BETWEEN 1 AND 7 THEN 'eligible'
         ELSE 'outside_window' END AS eligibility_status,
    CASE WHEN risk_level = 'high' THEN 'high_risk'
         WHEN risk_level = 'medium' THEN 'medium_risk'
         WHEN risk_level = 'low' AND payment_profile = 'early_payer' THEN 'low_early_payer'
         WHEN risk_level = 'low' THEN 'low_risk' ELSE 'review' END AS template
  FROM rem
),
rem3 AS (
  SELECT *, CASE WHEN eligibility_status = 'eligible' THEN 1 ELSE 0 END AS is_eligible FROM rem2
)
