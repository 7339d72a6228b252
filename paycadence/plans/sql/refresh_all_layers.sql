WITH {{payments_clean}}, {{behavior}}, {{registry}}, {{indicators}}, {{invoices}}, {{reminders}}, {{decisions}}
SELECT 'ingest_bronze' AS layer, (SELECT COUNT(*) FROM instalment_payments) + (SELECT COUNT(*) FROM applicants) AS n_rows
UNION ALL SELECT 'clean_payments', COUNT(*) FROM pay
UNION ALL SELECT 'clean_customers', COUNT(*) FROM cust
UNION ALL SELECT 'customer_behavior', COUNT(*) FROM beh
UNION ALL SELECT 'customer_indicators', COUNT(*) FROM ind
UNION ALL SELECT 'reminder_base', COUNT(*) FROM rem3
UNION ALL SELECT 'decision_input', COUNT(*) FROM dec2
UNION ALL SELECT 'recommend_contacts', COUNT(*) FROM dec2
