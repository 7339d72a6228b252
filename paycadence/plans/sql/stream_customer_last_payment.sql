WITH {{postings_once}},
l AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY paid_at DESC, posting_id DESC) AS rn
  FROM once WHERE customer_id IS NOT NULL
)
SELECT customer_id, COUNT(*) AS n_postings, CAST(round(SUM(CAST(amount AS DECIMAL(38, 6))), 2) AS DOUBLE) AS total_paid,
       MAX(paid_at) AS last_paid_at, MAX(amount) FILTER (WHERE rn = 1) AS last_amount,
       MAX(posting_id) FILTER (WHERE rn = 1) AS last_posting_id
FROM l GROUP BY customer_id
