WITH g AS (SELECT *, COUNT(*) AS n FROM applicants GROUP BY ALL),
v AS (SELECT SK_ID_CURR AS k, COUNT(*) AS versions FROM g GROUP BY 1),
r AS (
  SELECT g.*, v.versions,
    CASE WHEN g.SK_ID_CURR IS NULL THEN 'null_key' WHEN v.versions > 1 THEN 'conflicting_key' END AS r0,
    CASE WHEN round(abs(DAYS_BIRTH) / 365.25) < 18 OR round(abs(DAYS_BIRTH) / 365.25) > 100 THEN 'age_out_of_range'
         WHEN AMT_CREDIT < 0 OR AMT_ANNUITY < 0 OR AMT_INCOME_TOTAL < 0 OR AMT_GOODS_PRICE < 0 THEN 'negative_amount' END AS r2
  FROM g LEFT JOIN v ON g.SK_ID_CURR IS NOT DISTINCT FROM v.k
)
SELECT SK_ID_CURR AS customer_id, COALESCE(r0, r2) AS reason, COALESCE(r0, r2) IS NOT NULL AS is_quarantined FROM r
UNION ALL
SELECT SK_ID_CURR, COALESCE(r0, 'repeat'), true FROM r, range(1, CAST(n AS BIGINT)) t(i) WHERE n > 1
