WITH {{payments_clean}}, {{behavior}}, {{invoices}}, {{postings_once}},
paid AS (SELECT invoice_id, SUM(CAST(round(amount * 100) AS BIGINT)) AS cents FROM once GROUP BY invoice_id),
owed AS (
  SELECT i.invoice_id, i.due_date, CAST(round(i.amount * 100) AS BIGINT) - COALESCE(p.cents, 0) AS cents, b.risk_level
  FROM inv i LEFT JOIN paid p ON p.invoice_id = i.invoice_id LEFT JOIN beh b ON b.customer_id = i.customer_id AND b.risk_level <> 'unknown'
  WHERE i.due_date IS NOT NULL
),
delays AS (SELECT risk_level, days_vs_due AS delay, COUNT(*) AS n FROM pay JOIN beh USING (customer_id) WHERE days_vs_due IS NOT NULL GROUP BY ALL),
chances AS (
  SELECT invoice_id, o.due_date + CAST(delay AS INTEGER) AS day, cents * SUM(n) / SUM(SUM(n)) OVER (PARTITION BY invoice_id) AS cents
  FROM owed o JOIN delays d ON o.risk_level IS NULL OR o.risk_level = d.risk_level
  WHERE cents > 0 AND o.due_date + CAST(delay AS INTEGER) >= DATE '2026-03-02' GROUP BY invoice_id, day, cents
),
days AS (SELECT DATE '2026-03-02' + CAST(i AS INTEGER) AS day FROM range(0, 30) t(i))
SELECT day, COALESCE((SELECT SUM(cents) FROM owed WHERE due_date = day AND cents > 0), 0) / 100e0,
       COALESCE((SELECT SUM(cents) FROM chances c WHERE c.day = days.day), 0) / 100e0
FROM days
