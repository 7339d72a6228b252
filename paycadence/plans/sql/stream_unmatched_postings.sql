WITH {{postings_once}}
SELECT posting_id, invoice_id, customer_id, amount, paid_at,
       CASE WHEN invoice_id IS NULL THEN 'no_invoice_id' ELSE 'unknown_invoice' END AS reason
FROM once
WHERE invoice_id IS NULL
   OR invoice_id NOT IN (SELECT invoice_id FROM open_invoices WHERE invoice_id IS NOT NULL)
