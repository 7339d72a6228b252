WITH {{payments_clean}}, {{behavior}}
SELECT customer_id, n_rows, total_due, risk_level FROM beh
WHERE customer_id NOT IN (SELECT SK_ID_CURR FROM applicants WHERE SK_ID_CURR IS NOT NULL)
