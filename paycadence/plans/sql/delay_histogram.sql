WITH c AS (
  SELECT DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS delay_days, COUNT(*) AS n_rows
  FROM instalment_payments
  WHERE DAYS_ENTRY_PAYMENT IS NOT NULL AND DAYS_INSTALMENT IS NOT NULL
  GROUP BY 1
)
SELECT delay_days, n_rows, CAST(row_number() OVER (ORDER BY n_rows DESC, delay_days ASC) AS INTEGER) AS rank FROM c
