WITH {{payments_clean}}, {{behavior}}, {{registry}}, {{indicators}}, {{invoices}}, {{reminders}}, {{decisions}}, {{recommend}}
SELECT CAST(row_number() OVER (ORDER BY block_reason, customer_id) AS INTEGER) AS position,
       customer_id, invoice_id, risk_level, block_reason, final_action
FROM rec2 WHERE automation_status = 'blocked'
ORDER BY block_reason, customer_id
LIMIT 10
