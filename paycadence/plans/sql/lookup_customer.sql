WITH {{payments_clean}}, {{behavior}}, {{registry}}, {{indicators}}, {{invoices}}, {{reminders}}, {{decisions}}, {{recommend}}
SELECT r.customer_id, r.invoice_id, r.days_to_due, r.risk_level, i.payment_profile, i.late_pct, i.max_days_late,
       i.contact_channel, r.block_reason, r.final_priority, r.final_action
FROM rec2 r LEFT JOIN ind i ON r.customer_id = i.customer_id
WHERE r.customer_id = 470001
