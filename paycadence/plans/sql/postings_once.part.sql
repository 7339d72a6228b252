once AS (
  SELECT posting_id, invoice_id, customer_id, amount, method, paid_at, received_at, n_deliveries FROM (
    SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY received_at) AS rn,
           COUNT(*) OVER (PARTITION BY posting_id) AS n_deliveries
    FROM payment_postings
  ) WHERE rn = 1
)
