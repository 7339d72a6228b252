WITH {{postings_once}},
answers AS (
  SELECT invoice_id, received_at AS at FROM once WHERE amount > 0
  UNION ALL SELECT invoice_id, written_at FROM payer_notes
),
sent AS (SELECT DISTINCT ON (send_id) *, sent_at + INTERVAL 72 HOUR AS escalate_at FROM sent_reminders WHERE invoice_id IS NOT NULL)
SELECT send_id, customer_id, invoice_id, channel, sent_at, escalate_at FROM sent s
WHERE escalate_at <= TIMESTAMP '2026-03-02'
  AND NOT EXISTS (SELECT 1 FROM answers a WHERE a.invoice_id = s.invoice_id AND a.at > s.sent_at AND a.at <= s.escalate_at)
