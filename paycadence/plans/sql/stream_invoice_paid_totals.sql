WITH {{postings_once}}
SELECT invoice_id, COUNT(*) AS n_postings, CAST(round(SUM(CAST(amount AS DECIMAL(38, 6))), 2) AS DOUBLE) AS paid_amount,
       MIN(paid_at) AS first_paid_at, MAX(paid_at) AS last_paid_at
FROM once WHERE invoice_id IS NOT NULL GROUP BY invoice_id
