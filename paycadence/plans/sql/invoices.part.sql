inv AS (
  SELECT invoice_id, customer_id, due_date, amount, updated_at, n_versions FROM (
    SELECT *,
      row_number() OVER (PARTITION BY invoice_id ORDER BY updated_at DESC) AS rn,
      COUNT(DISTINCT updated_at) OVER (PARTITION BY invoice_id) AS n_versions
    FROM open_invoices
  ) WHERE rn = 1
)
