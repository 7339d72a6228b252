WITH {{payments_clean}}, {{behavior}}, {{invoices}}
SELECT invoice_id, customer_id, due_date, amount,
       COALESCE(customer_id IN (SELECT SK_ID_CURR FROM applicants WHERE SK_ID_CURR IS NOT NULL), false) AS in_registry
FROM inv
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM beh)
