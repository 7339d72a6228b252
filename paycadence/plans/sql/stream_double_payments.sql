WITH {{postings_once}},
o AS (SELECT * FROM once WHERE invoice_id IS NOT NULL)
SELECT a.invoice_id, a.posting_id AS first_posting_id, b.posting_id AS second_posting_id, a.amount,
       CAST(floor((epoch_us(b.paid_at) - epoch_us(a.paid_at)) / 1000000) AS BIGINT) AS gap_seconds
FROM o a JOIN o b ON a.invoice_id = b.invoice_id AND a.amount = b.amount AND a.posting_id <> b.posting_id
WHERE epoch_us(b.paid_at) - epoch_us(a.paid_at) BETWEEN 0 AND 600000000
  AND (a.paid_at < b.paid_at OR (a.paid_at = b.paid_at AND a.posting_id < b.posting_id))
