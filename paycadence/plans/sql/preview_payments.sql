SELECT * FROM instalment_payments
ORDER BY SK_ID_CURR NULLS FIRST, SK_ID_PREV NULLS FIRST, NUM_INSTALMENT_NUMBER NULLS FIRST,
         NUM_INSTALMENT_VERSION NULLS FIRST, DAYS_INSTALMENT NULLS FIRST, DAYS_ENTRY_PAYMENT NULLS FIRST,
         AMT_INSTALMENT NULLS FIRST, AMT_PAYMENT NULLS FIRST
LIMIT 10
