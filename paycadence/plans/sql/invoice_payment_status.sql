WITH {{invoices}}, {{postings_once}},
paid AS (
  SELECT invoice_id, COUNT(*) AS n_postings, SUM(CAST(amount AS DECIMAL(38, 6))) AS paid
  FROM once WHERE invoice_id IS NOT NULL GROUP BY invoice_id
),
j AS (
  SELECT v.invoice_id, v.customer_id, v.due_date, v.amount, COALESCE(p.n_postings, 0) AS n_postings,
         round(COALESCE(p.paid, 0), 2) AS paid_dec
  FROM inv v LEFT JOIN paid p ON v.invoice_id = p.invoice_id
)
SELECT invoice_id, customer_id, due_date, amount, n_postings, CAST(paid_dec AS DOUBLE) AS paid_amount,
       CAST(round(CAST(amount AS DECIMAL(38, 6)) - paid_dec, 2) AS DOUBLE) AS remaining,
       CASE WHEN amount IS NULL THEN 'no_amount'
            WHEN paid_dec = 0 THEN 'unpaid'
            WHEN paid_dec < CAST(amount AS DECIMAL(38, 6)) THEN 'partial'
            WHEN paid_dec = CAST(amount AS DECIMAL(38, 6)) THEN 'paid'
            ELSE 'overpaid' END AS status
FROM j
