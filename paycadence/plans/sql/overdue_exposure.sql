WITH {{payments_clean}}, {{behavior}}, {{registry}}, {{indicators}}, {{invoices}},
o AS (
  SELECT v.*, COALESCE(i.risk_level, 'unknown') AS risk_level,
         CASE WHEN DATE '2026-03-02' - v.due_date <= 7 THEN '1_7_days'
              WHEN DATE '2026-03-02' - v.due_date <= 30 THEN '8_30_days' ELSE '31_plus_days' END AS overdue_band
  FROM inv v LEFT JOIN ind i ON v.customer_id = i.customer_id
  WHERE v.due_date < DATE '2026-03-02'
)
SELECT risk_level, overdue_band, COUNT(*) AS n_invoices, COUNT(DISTINCT customer_id) AS n_customers,
       CAST(round(SUM(CAST(amount AS DECIMAL(38, 6))), 2) AS DOUBLE) AS amount
FROM o GROUP BY 1, 2
