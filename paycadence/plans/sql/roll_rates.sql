WITH p AS (
  SELECT COALESCE(SK_ID_CURR, -1) AS c, DAYS_INSTALMENT AS due, DAYS_ENTRY_PAYMENT AS paid
  FROM instalment_payments WHERE DAYS_INSTALMENT IS NOT NULL AND DAYS_ENTRY_PAYMENT IS NOT NULL
),
seen AS (SELECT c, MIN(due) AS lo, GREATEST(MAX(due), MAX(paid)) AS hi FROM p GROUP BY c),
points AS (SELECT c, t FROM seen JOIN (SELECT -30 * i AS t FROM range(0, 400) r(i)) ON t BETWEEN lo AND hi),
longest AS (SELECT c, t, MAX(t - due) AS days FROM points JOIN p USING (c) WHERE due < t AND t < paid GROUP BY c, t),
bands AS (
  SELECT c, t, CASE WHEN days IS NULL THEN 'current' WHEN days < 30 THEN '1_29' WHEN days < 60 THEN '30_59' WHEN days < 90 THEN '60_89' ELSE '90_plus' END AS band
  FROM points LEFT JOIN longest USING (c, t)
),
moves AS (SELECT a.band AS from_band, b.band AS to_band, COUNT(*) AS n FROM bands a JOIN bands b ON b.c = a.c AND b.t = a.t + 30 GROUP BY ALL)
SELECT from_band, to_band, n, round(100e0 * n / SUM(n) OVER (PARTITION BY from_band), 2) FROM moves
