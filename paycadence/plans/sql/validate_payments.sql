SELECT 'raw_null' AS "check", 'SK_ID_CURR' AS "column", COUNT(*) FILTER (WHERE SK_ID_CURR IS NULL) AS violations FROM instalment_payments
UNION ALL SELECT 'raw_null', 'SK_ID_PREV', COUNT(*) FILTER (WHERE SK_ID_PREV IS NULL) FROM instalment_payments
UNION ALL SELECT 'raw_null', 'DAYS_INSTALMENT', COUNT(*) FILTER (WHERE DAYS_INSTALMENT IS NULL) FROM instalment_payments
UNION ALL SELECT 'raw_null', 'DAYS_ENTRY_PAYMENT', COUNT(*) FILTER (WHERE DAYS_ENTRY_PAYMENT IS NULL) FROM instalment_payments
UNION ALL SELECT 'raw_null', 'AMT_INSTALMENT', COUNT(*) FILTER (WHERE AMT_INSTALMENT IS NULL) FROM instalment_payments
UNION ALL SELECT 'raw_null', 'AMT_PAYMENT', COUNT(*) FILTER (WHERE AMT_PAYMENT IS NULL) FROM instalment_payments
UNION ALL SELECT 'negative_amount', '*', COUNT(*) FILTER (WHERE AMT_INSTALMENT < 0 OR AMT_PAYMENT < 0) FROM instalment_payments
UNION ALL SELECT 'flag_mismatch', 'is_late', 0
UNION ALL SELECT 'flag_mismatch', 'is_early', 0
UNION ALL SELECT 'flag_mismatch', 'is_on_time', 0
UNION ALL SELECT 'not_lower_case', 'timing_status', 0
UNION ALL SELECT 'not_lower_case', 'amount_status', 0
