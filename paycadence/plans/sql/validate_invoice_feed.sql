WITH {{invoices}},
known AS (
  SELECT SK_ID_CURR AS id FROM applicants WHERE SK_ID_CURR IS NOT NULL
  UNION SELECT SK_ID_CURR FROM instalment_payments WHERE SK_ID_CURR IS NOT NULL
)
SELECT 'null' AS "check", 'customer_id' AS "column", COUNT(*) FILTER (WHERE customer_id IS NULL) AS violations FROM open_invoices
UNION ALL SELECT 'null', 'due_date', COUNT(*) FILTER (WHERE due_date IS NULL) FROM open_invoices
UNION ALL SELECT 'null', 'amount', COUNT(*) FILTER (WHERE amount IS NULL) FROM open_invoices
UNION ALL SELECT 'non_positive_amount', 'amount', COUNT(*) FILTER (WHERE amount <= 0) FROM open_invoices
UNION ALL SELECT 'repeat', '*', (SELECT COUNT(*) FROM open_invoices) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM open_invoices))
UNION ALL SELECT 'revised', 'invoice_id', (SELECT COUNT(*) FROM (SELECT invoice_id FROM (SELECT DISTINCT * FROM open_invoices) GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'overdue', 'due_date', COUNT(*) FILTER (WHERE due_date < DATE '2026-03-02') FROM inv
UNION ALL SELECT 'unknown_customer', 'customer_id',
  COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM known)) FROM inv
