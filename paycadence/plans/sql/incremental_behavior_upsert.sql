WITH {{payments_clean}}, {{behavior}}
SELECT customer_id, n_rows, n_valid, n_late, late_pct, avg_days_late, max_days_late, total_due, total_paid,
       payment_profile, risk_level
FROM beh
