WITH {{postings_once}}
SELECT CAST(timezone('UTC', paid_at) AS DATE) AS pay_date,
       lower(regexp_replace(method, '^\s+|\s+$', '', 'g')) AS method,
       COUNT(*) AS n_postings, CAST(round(SUM(CAST(amount AS DECIMAL(38, 6))), 2) AS DOUBLE) AS amount,
       COUNT(DISTINCT customer_id) AS n_customers
FROM once WHERE epoch_us(received_at) - epoch_us(paid_at) <= 172800000000
GROUP BY 1, 2
