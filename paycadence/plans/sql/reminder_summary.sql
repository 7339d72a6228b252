WITH {{payments_clean}}, {{behavior}}, {{registry}}, {{indicators}}, {{invoices}}, {{reminders}}
SELECT COUNT(*) AS n_rows, COUNT(DISTINCT customer_id) AS n_customers,
       COUNT(*) FILTER (WHERE is_eligible = 1) AS n_eligible,
       COUNT(*) FILTER (WHERE is_eligible <> 1) AS n_not_eligible,
       CAST(round(SUM(CAST(amount AS DECIMAL(38, 6))), 2) AS DOUBLE) AS total_amount
FROM rem3
