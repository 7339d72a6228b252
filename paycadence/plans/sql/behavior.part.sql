beh_raw AS (
  SELECT
    customer_id,
    COUNT(*) AS n_rows,
    COUNT(*) FILTER (WHERE timing_status <> 'no_payment') AS n_valid,
    CAST(SUM(is_late) AS BIGINT) AS n_late,
    CAST(SUM(is_early) AS BIGINT) AS n_early,
    CAST(SUM(is_on_time) AS BIGINT) AS n_on_time,
    CAST(SUM(is_partial) AS BIGINT) AS n_partial,
    CAST(SUM(is_overpaid) AS BIGINT) AS n_overpaid,
    COUNT(*) FILTER (WHERE n_critical_nulls > 0) AS n_rows_with_nulls,
    CAST(SUM(n_critical_nulls) AS BIGINT) AS n_null_fields,
    AVG(days_vs_due) AS avg_d,
    AVG(days_vs_due) FILTER (WHERE days_vs_due > 0) AS avg_late,
    MAX(days_late) AS max_late,
    MAX(days_early) AS max_early,
    SUM(CAST(amount_due AS DECIMAL(38, 6))) AS sum_due,
    SUM(CAST(amount_paid AS DECIMAL(38, 6))) AS sum_paid
  FROM pay
  GROUP BY customer_id
),
beh_num AS (
  SELECT
    customer_id, n_rows, n_valid, n_late, n_early, n_on_time, n_partial, n_overpaid, n_rows_with_nulls, n_null_fields,
    COALESCE(round(100e0 * n_late / NULLIF(n_valid, 0), 2), 0.0) + 0e0 AS late_pct,
    COALESCE(round(avg_d, 2), 0.0) + 0e0 AS avg_days_vs_due,
    COALESCE(round(avg_late, 2), 0.0) + 0e0 AS avg_days_late,
    COALESCE(max_late, 0.0) AS max_days_late,
    COALESCE(max_early, 0.0) AS max_days_early,
    CAST(round(sum_due, 2) AS DOUBLE) AS total_due,
    CAST(round(sum_paid, 2) AS DOUBLE) AS total_paid,
    CAST(round(sum_paid - sum_due, 2) AS DOUBLE) AS balance
  FROM beh_raw
),
beh AS (
  SELECT *,
    CASE
      WHEN n_valid = 0 THEN 'unknown'
      WHEN n_late = 0 AND n_early >= n_on_time THEN 'early_payer'
      WHEN n_late = 0 THEN 'on_time_payer'
      WHEN late_pct < 10 THEN 'low_delay'
      WHEN late_pct < 30 THEN 'moderate_delay'
      ELSE 'high_delay'
    END AS payment_profile,
    CASE
      WHEN n_valid = 0 THEN 'unknown'
      WHEN late_pct >= 30 OR max_days_late >= 30 THEN 'high'
      WHEN late_pct >= 10 OR avg_days_late >= 5 OR max_days_late >= 10 THEN 'medium'
      ELSE 'low'
    END AS risk_level
  FROM beh_num
)
