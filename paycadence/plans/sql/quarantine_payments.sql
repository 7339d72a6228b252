WITH g AS (SELECT *, COUNT(*) AS n FROM instalment_payments GROUP BY ALL),
r AS (
  SELECT g.*,
    CASE WHEN SK_ID_CURR IS NULL THEN 'null_customer' WHEN DAYS_INSTALMENT IS NULL THEN 'null_due_day'
         WHEN AMT_INSTALMENT < 0 OR AMT_PAYMENT < 0 THEN 'negative_amount' END AS r0
  FROM g
)
SELECT SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, DAYS_ENTRY_PAYMENT,
       AMT_INSTALMENT, AMT_PAYMENT, r0 AS reason, r0 IS NOT NULL AS is_quarantined FROM r
UNION ALL
SELECT SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, DAYS_ENTRY_PAYMENT,
       AMT_INSTALMENT, AMT_PAYMENT, COALESCE(r0, 'repeat'), true FROM r, range(1, CAST(n AS BIGINT)) t(i) WHERE n > 1
