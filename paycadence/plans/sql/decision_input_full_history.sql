WITH {{payments_clean}}, {{behavior}}, {{registry}}, {{indicators}}, {{invoices}}, {{reminders}}, {{decisions_full}}
SELECT customer_id, invoice_id, days_to_due, risk_level, late_pct, n_unpaid, open_amount, avg_days_late,
       max_days_late, history_profile, severity, is_blocked, block_reason, base_priority
FROM decf3
