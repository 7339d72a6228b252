pickf AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id ORDER BY is_eligible DESC, due_date ASC NULLS LAST, invoice_id ASC) AS rn
    FROM rem3
  ) WHERE rn = 1
),
histf AS (
  SELECT *,
    n_rows - n_valid AS n_unpaid,
    CASE WHEN total_due IS NULL OR total_paid IS NULL THEN NULL ELSE greatest(total_due - total_paid, 0.0) END AS open_amount
  FROM pickf
),
decf AS (
  SELECT *,
    CASE WHEN COALESCE(n_unpaid, 0) > 0 OR COALESCE(open_amount, 0) > 0 THEN 'delinquent'
         WHEN COALESCE(late_pct, 0) >= 30 OR COALESCE(avg_days_late, 0) > 5 OR COALESCE(max_days_late, 0) >= 15 THEN 'recurrent_late'
         WHEN COALESCE(late_pct, 0) >= 10 THEN 'irregular'
         ELSE 'good' END AS history_profile,
    CASE WHEN is_registered = 0 THEN 'unregistered'
         WHEN risk_level = 'unknown' THEN 'unknown_risk'
         WHEN is_eligible = 0 THEN 'not_eligible'
         ELSE 'not_applicable' END AS block_reason
  FROM histf
),
decf2 AS (
  SELECT *,
    CASE history_profile WHEN 'good' THEN 'low' WHEN 'irregular' THEN 'medium' ELSE 'high' END AS severity,
    block_reason <> 'not_applicable' AS is_blocked
  FROM decf
),
decf3 AS (
  SELECT *,
    CASE WHEN is_blocked THEN 'blocked'
         WHEN COALESCE(days_to_due, 999) <= 1 AND (risk_level = 'high' OR severity = 'high') THEN 'high'
         WHEN COALESCE(days_to_due, 999) <= 3 AND (risk_level IN ('high', 'medium') OR severity = 'high') THEN 'medium_high'
         WHEN COALESCE(days_to_due, 999) <= 5 OR is_prioritized = 1 THEN 'medium'
         ELSE 'low' END AS base_priority
  FROM decf2
)
