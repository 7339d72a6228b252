WITH {{payments_clean}}
SELECT CAST(floor(raw_due_day / 30) AS BIGINT) AS period,
       COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE timing_status <> 'no_payment') AS n_valid,
       CAST(SUM(is_late) AS BIGINT) AS n_late,
       COALESCE(round(100e0 * SUM(is_late) / NULLIF(COUNT(*) FILTER (WHERE timing_status <> 'no_payment'), 0), 2), 0.0) + 0e0 AS late_pct,
       COALESCE(round(AVG(days_vs_due) FILTER (WHERE days_vs_due > 0), 2), 0.0) + 0e0 AS avg_days_late,
       CAST(round(SUM(CAST(amount_due AS DECIMAL(38, 6))), 2) AS DOUBLE) AS total_due
FROM pay WHERE raw_due_day IS NOT NULL
GROUP BY 1
