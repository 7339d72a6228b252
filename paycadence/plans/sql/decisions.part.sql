pick AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY is_eligible DESC, due_date ASC NULLS LAST, invoice_id ASC) AS rn
    FROM rem3
  ) WHERE rn = 1
),
hist AS (
  SELECT *,
    CASE WHEN COALESCE(avg_days_late, 0) > 5 OR COALESCE(max_days_late, 0) >= 15 THEN 'recurrent_late'
         ELSE 'good' END AS history_profile
  FROM pick
),
dec AS (
  SELECT
    customer_id, invoice_id, due_date, days_to_due, amount, risk_level, payment_profile, contact_channel,
    contact_action, business_group,
    is_registered = 1 AS is_registered, is_eligible = 1 AS is_eligible, is_prioritized = 1 AS is_prioritized,
    avg_days_late, max_days_late, history_profile,
    CASE history_profile WHEN 'good' THEN 'low' WHEN 'irregular' THEN 'medium' ELSE 'high' END AS severity,
    CASE WHEN is_registered = 0 THEN 'unregistered'
         WHEN risk_level = 'unknown' THEN 'unknown_risk'
         WHEN is_eligible = 0 THEN 'not_eligible'
         ELSE 'not_applicable' END AS block_reason
  FROM hist
),
dec2 AS (
  SELECT *,
    block_reason <> 'not_applicable' AS is_blocked,
    CASE WHEN block_reason <> 'not_applicable' THEN 'blocked'
         WHEN COALESCE(days_to_due, 999) <= 1 AND (risk_level = 'high' OR severity = 'high') THEN 'high'
         WHEN COALESCE(days_to_due, 999) <= 3 AND (risk_level IN ('high', 'medium') OR severity = 'high') THEN 'medium_high'
         WHEN COALESCE(days_to_due, 999) <= 5 OR is_prioritized THEN 'medium'
         ELSE 'low' END AS base_priority
  FROM dec
)
