WITH {{postings_once}},
n AS (
  SELECT
    COUNT(*) FILTER (WHERE invoice_id IS NULL) AS null_invoice,
    COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
    COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(paid_at) > 172800000000) AS late,
    COUNT(*) FILTER (WHERE received_at < paid_at) AS before_paid,
    COUNT(*) FILTER (WHERE amount <= 0) AS non_positive,
    COUNT(*) FILTER (WHERE lower(regexp_replace(method, '^\s+|\s+$', '', 'g')) <> method) AS unnormalized,
    COUNT(*) FILTER (WHERE lower(regexp_replace(COALESCE(method, ''), '^\s+|\s+$', '', 'g'))
                            NOT IN ('pix', 'boleto', 'card', 'debit')) AS unknown_method
  FROM once
)
SELECT 'redelivered' AS "check", 'posting_id' AS "column",
       (SELECT COUNT(*) - COUNT(DISTINCT posting_id) FROM payment_postings) AS violations
UNION ALL SELECT 'null', 'invoice_id', null_invoice FROM n
UNION ALL SELECT 'null', 'customer_id', null_customer FROM n
UNION ALL SELECT 'late_arrival', 'received_at', late FROM n
UNION ALL SELECT 'received_before_paid', 'received_at', before_paid FROM n
UNION ALL SELECT 'non_positive_amount', 'amount', non_positive FROM n
UNION ALL SELECT 'unnormalized_method', 'method', unnormalized FROM n
UNION ALL SELECT 'unknown_method', 'method', unknown_method FROM n
