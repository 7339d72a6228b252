WITH d AS (SELECT DISTINCT * FROM instalment_payments),
k AS (
  SELECT COALESCE(SK_ID_CURR, -1) AS customer_id, COALESCE(SK_ID_PREV, -1) AS contract_id,
         COALESCE(NUM_INSTALMENT_VERSION, 0.0) AS version, COALESCE(NUM_INSTALMENT_NUMBER, 0) AS instalment_number,
         COUNT(*) AS n_payment_rows, MIN(DAYS_INSTALMENT) AS due_day, MAX(AMT_INSTALMENT) AS amount_due,
         COALESCE(SUM(CAST(AMT_PAYMENT AS DECIMAL(38, 6))), 0) AS paid,
         MIN(DAYS_ENTRY_PAYMENT) AS first_paid_day, MAX(DAYS_ENTRY_PAYMENT) AS last_paid_day
  FROM d GROUP BY 1, 2, 3, 4
)
SELECT customer_id, contract_id, version, instalment_number, n_payment_rows, due_day, amount_due,
       CAST(paid AS DOUBLE) AS amount_paid, first_paid_day, last_paid_day,
       COALESCE(paid >= CAST(amount_due AS DECIMAL(38, 6)), false) AS is_settled,
       CASE WHEN last_paid_day IS NULL OR due_day IS NULL THEN NULL
            ELSE greatest(last_paid_day - due_day, 0.0) END AS final_days_late
FROM k
