WITH {{invoices}}
SELECT invoice_id, customer_id, due_date, amount, updated_at, n_versions FROM inv
