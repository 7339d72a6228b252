WITH RECURSIVE {{payments_clean}}, {{behavior}}, {{invoices}}, {{postings_once}},
running AS (
  SELECT o.invoice_id, o.paid_at, v.amount,
         SUM(CAST(round(o.amount * 100) AS BIGINT)) OVER (PARTITION BY o.invoice_id ORDER BY o.paid_at, o.posting_id ROWS UNBOUNDED PRECEDING) AS cents
  FROM once o JOIN inv v ON v.invoice_id = o.invoice_id
),
settled AS (SELECT invoice_id, MIN(paid_at) AS settled_at FROM running WHERE cents >= round(amount * 100) GROUP BY invoice_id),
started AS (SELECT invoice_id, MIN(sent_at) AS start FROM sent_reminders WHERE sent_at < TIMESTAMP '2026-03-02' GROUP BY invoice_id),
watched AS (
  SELECT COALESCE(b.risk_level, 'unknown') AS risk_level, COALESCE(settled_at < TIMESTAMP '2026-03-02', false) AS is_paid,
         CAST(floor(epoch(LEAST(settled_at, TIMESTAMP '2026-03-02') - start) / 86400) AS INTEGER) AS day
  FROM inv v JOIN started s ON s.invoice_id = v.invoice_id LEFT JOIN settled t ON t.invoice_id = v.invoice_id LEFT JOIN beh b ON b.customer_id = v.customer_id
  WHERE v.amount > 0 AND (settled_at IS NULL OR settled_at > start)
),
counts AS (
  SELECT r.risk_level, d.day, COUNT(*) FILTER (WHERE w.day >= d.day) AS n_waiting, COUNT(*) FILTER (WHERE w.day = d.day AND is_paid) AS n_paid
  FROM (SELECT risk_level, MAX(day) AS last FROM watched GROUP BY risk_level) r
  JOIN (SELECT CAST(i AS INTEGER) AS day FROM range(0, 400) t(i)) d ON d.day <= r.last JOIN watched w ON w.risk_level = r.risk_level
  GROUP BY r.risk_level, d.day
),
curve AS (
  SELECT *, 1 - n_paid / CAST(n_waiting AS DOUBLE) AS unpaid_share FROM counts WHERE day = 0
  UNION ALL
  SELECT c.*, p.unpaid_share * (1 - c.n_paid / CAST(c.n_waiting AS DOUBLE)) FROM curve p JOIN counts c ON c.risk_level = p.risk_level AND c.day = p.day + 1
)
SELECT * FROM curve
