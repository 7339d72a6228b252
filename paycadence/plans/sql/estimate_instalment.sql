WITH {{payments_clean}}, {{behavior}}
SELECT customer_id, n_valid, total_due,
       round(least(greatest(COALESCE(total_due / NULLIF(n_valid, 0), 0.0), 50.0), 20000.0), 2) AS estimated_amount
FROM beh
