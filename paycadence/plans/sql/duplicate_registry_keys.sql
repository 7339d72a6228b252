WITH v AS (SELECT *, COUNT(*) AS copies FROM applicants GROUP BY ALL)
SELECT SK_ID_CURR AS customer_id, CAST(SUM(copies) AS BIGINT) AS n_rows, COUNT(*) AS n_versions,
       COUNT(*) > 1 AS is_conflict
FROM v GROUP BY SK_ID_CURR HAVING SUM(copies) > 1
