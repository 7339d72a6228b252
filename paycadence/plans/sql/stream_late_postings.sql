WITH {{postings_once}}
SELECT posting_id, invoice_id, amount, paid_at, received_at,
       (epoch_us(received_at) - epoch_us(paid_at)) / 3600000000e0 AS lateness_hours
FROM once WHERE epoch_us(received_at) - epoch_us(paid_at) > 172800000000
