pay AS (
  SELECT
    COALESCE(SK_ID_CURR, -1) AS customer_id,
    COALESCE(SK_ID_PREV, -1) AS contract_id,
    COALESCE(NUM_INSTALMENT_VERSION, 0.0) AS version,
    COALESCE(NUM_INSTALMENT_NUMBER, 0) AS instalment_number,
    COALESCE(DAYS_INSTALMENT, 0.0) AS due_day,
    COALESCE(DAYS_ENTRY_PAYMENT, 0.0) AS paid_day,
    COALESCE(AMT_INSTALMENT, 0.0) AS amount_due,
    COALESCE(AMT_PAYMENT, 0.0) AS amount_paid,
    DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS days_vs_due,
    CASE WHEN DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT THEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT ELSE 0.0 END AS days_late,
    CASE WHEN DAYS_ENTRY_PAYMENT < DAYS_INSTALMENT THEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT ELSE 0.0 END AS days_early,
    COALESCE(AMT_PAYMENT - AMT_INSTALMENT, 0.0) AS amount_gap,
    CASE
      WHEN DAYS_ENTRY_PAYMENT IS NULL AND AMT_PAYMENT IS NULL THEN 'no_payment'
      WHEN DAYS_ENTRY_PAYMENT IS NULL THEN 'paid_day_unknown'
      WHEN DAYS_INSTALMENT IS NULL THEN 'due_day_unknown'
      WHEN DAYS_ENTRY_PAYMENT < DAYS_INSTALMENT THEN 'early'
      WHEN DAYS_ENTRY_PAYMENT = DAYS_INSTALMENT THEN 'on_time'
      ELSE 'late'
    END AS timing_status,
    CASE
      WHEN AMT_PAYMENT IS NULL THEN 'paid_missing'
      WHEN AMT_INSTALMENT IS NULL THEN 'due_missing'
      WHEN AMT_PAYMENT < AMT_INSTALMENT THEN 'partial'
      WHEN AMT_PAYMENT = AMT_INSTALMENT THEN 'full'
      ELSE 'overpaid'
    END AS amount_status,
    CASE WHEN DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT THEN 1 ELSE 0 END AS is_late,
    CASE WHEN DAYS_ENTRY_PAYMENT < DAYS_INSTALMENT THEN 1 ELSE 0 END AS is_early,
    CASE WHEN DAYS_ENTRY_PAYMENT = DAYS_INSTALMENT THEN 1 ELSE 0 END AS is_on_time,
    CASE WHEN AMT_PAYMENT < AMT_INSTALMENT THEN 1 ELSE 0 END AS is_partial,
    CASE WHEN AMT_PAYMENT > AMT_INSTALMENT THEN 1 ELSE 0 END AS is_overpaid,
    CASE WHEN AMT_INSTALMENT < 0 OR AMT_PAYMENT < 0 THEN 1 ELSE 0 END AS has_negative_amount,
    CAST((SK_ID_CURR IS NULL)::INT + (SK_ID_PREV IS NULL)::INT + (DAYS_INSTALMENT IS NULL)::INT
       + (DAYS_ENTRY_PAYMENT IS NULL)::INT + (AMT_INSTALMENT IS NULL)::INT + (AMT_PAYMENT IS NULL)::INT AS INTEGER)
      AS n_critical_nulls,
    DAYS_INSTALMENT AS raw_due_day
  FROM instalment_payments
)
