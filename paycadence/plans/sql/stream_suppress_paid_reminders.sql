WITH {{payments_clean}}, {{behavior}}, {{registry}}, {{indicators}}, {{invoices}}, {{reminders}}, {{decisions}},
{{recommend}}, {{postings_once}},
paid AS (SELECT invoice_id, SUM(CAST(amount AS DECIMAL(38, 6))) AS paid FROM once WHERE invoice_id IS NOT NULL GROUP BY 1),
q AS (
  SELECT r.customer_id, r.invoice_id, r.amount, COALESCE(p.paid, 0) AS paid, r.final_priority, r.final_channel
  FROM rec2 r LEFT JOIN paid p ON r.invoice_id = p.invoice_id
  WHERE r.automation_status = 'ready'
)
SELECT customer_id, invoice_id, amount, CAST(round(paid, 2) AS DOUBLE) AS paid_so_far, final_priority, final_channel
FROM q WHERE amount IS NULL OR paid < CAST(amount AS DECIMAL(38, 6))
