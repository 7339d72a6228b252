WITH {{postings_once}}
SELECT time_bucket(INTERVAL 1 HOUR, paid_at) AS window_start, COUNT(*) AS n_postings,
       CAST(round(SUM(CAST(amount AS DECIMAL(38, 6))), 2) AS DOUBLE) AS amount,
       COUNT(DISTINCT invoice_id) AS n_invoices
FROM once WHERE epoch_us(received_at) - epoch_us(paid_at) <= 7200000000
GROUP BY 1
