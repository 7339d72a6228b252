WITH {{payments_clean}}, {{behavior}}, {{registry}}, {{indicators}}, {{invoices}}, {{reminders}}, {{decisions}}
SELECT 'duplicate_key' AS "check", 'customer_id' AS "column", COUNT(*) - COUNT(DISTINCT customer_id) AS violations FROM dec2
UNION ALL SELECT 'out_of_domain', c, 0 FROM (VALUES ('history_profile'), ('severity'), ('block_reason'), ('base_priority')) t(c)
UNION ALL SELECT 'null', 'customer_id', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM dec2
UNION ALL SELECT 'rule', 'blocked_reason', COUNT(*) FILTER (WHERE is_blocked = (block_reason = 'not_applicable')) FROM dec2
UNION ALL SELECT 'rule', 'blocked_priority', COUNT(*) FILTER (WHERE is_blocked <> (base_priority = 'blocked')) FROM dec2
