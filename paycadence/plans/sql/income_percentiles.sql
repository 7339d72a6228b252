WITH {{registry}},
r AS (
  SELECT income_type, income FROM cust WHERE income IS NOT NULL
  UNION ALL
  SELECT 'all', income FROM cust WHERE income IS NOT NULL
)
SELECT income_type, COUNT(*) AS n_customers, AVG(income) AS mean_income,
       quantile_cont(income, 0.1) AS p10, quantile_cont(income, 0.25) AS p25, quantile_cont(income, 0.5) AS median,
       quantile_cont(income, 0.75) AS p75, quantile_cont(income, 0.9) AS p90, MAX(income) AS max_income
FROM r GROUP BY income_type
