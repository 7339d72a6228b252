WITH {{invoices}}, {{postings_once}},
j AS (
  SELECT v.invoice_id, v.customer_id, v.amount AS inv_amount, o.posting_id, o.amount, o.paid_at,
         SUM(CAST(round(o.amount * 100) AS BIGINT)) OVER (
           PARTITION BY v.invoice_id ORDER BY o.paid_at, o.posting_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM inv v JOIN once o ON v.invoice_id = o.invoice_id
  WHERE v.amount IS NOT NULL AND v.amount > 0
)
SELECT invoice_id, customer_id, inv_amount AS amount,
       CAST(round(SUM(CAST(amount AS DECIMAL(38, 6))), 2) AS DOUBLE) AS paid_amount, COUNT(*) AS n_postings,
       MIN(paid_at) FILTER (WHERE cum >= CAST(round(inv_amount * 100) AS BIGINT)) AS settled_at,
       CAST(round(SUM(CAST(amount AS DECIMAL(38, 6))) - CAST(inv_amount AS DECIMAL(38, 6)), 2) AS DOUBLE) AS overpaid
FROM j GROUP BY invoice_id, customer_id, inv_amount
HAVING MIN(paid_at) FILTER (WHERE cum >= CAST(round(inv_amount * 100) AS BIGINT)) IS NOT NULL
