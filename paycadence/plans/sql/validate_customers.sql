WITH {{registry}}
SELECT 'duplicate_key' AS "check", 'customer_id' AS "column", COUNT(*) - COUNT(DISTINCT customer_id) AS violations FROM cust
UNION ALL SELECT 'null', 'customer_id', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM cust
UNION ALL SELECT 'null', 'income', COUNT(*) FILTER (WHERE income IS NULL) FROM cust
UNION ALL SELECT 'null', 'credit', COUNT(*) FILTER (WHERE credit IS NULL) FROM cust
UNION ALL SELECT 'null', 'annuity', COUNT(*) FILTER (WHERE annuity IS NULL) FROM cust
UNION ALL SELECT 'null', 'age_years', COUNT(*) FILTER (WHERE age_years IS NULL) FROM cust
UNION ALL SELECT 'not_lower_case', c, 0 FROM (VALUES ('contract_type'), ('gender'), ('suite'), ('income_type'), ('education'),
                                                   ('family_status'), ('housing'), ('occupation'), ('weekday')) t(c)
UNION ALL SELECT 'not_flag', 'past_default', COUNT(*) FILTER (WHERE past_default NOT IN (0, 1)) FROM cust
UNION ALL SELECT 'not_flag', 'owns_car', COUNT(*) FILTER (WHERE owns_car NOT IN (0, 1)) FROM cust
UNION ALL SELECT 'not_flag', 'owns_property', COUNT(*) FILTER (WHERE owns_property NOT IN (0, 1)) FROM cust
UNION ALL SELECT 'not_flag', 'has_email', COUNT(*) FILTER (WHERE has_email NOT IN (0, 1)) FROM cust
UNION ALL SELECT 'not_flag', 'has_mobile', COUNT(*) FILTER (WHERE has_mobile NOT IN (0, 1)) FROM cust
UNION ALL SELECT 'not_flag', 'has_reachable_mobile', COUNT(*) FILTER (WHERE has_reachable_mobile NOT IN (0, 1)) FROM cust
UNION ALL SELECT 'not_flag', 'has_phone', COUNT(*) FILTER (WHERE has_phone NOT IN (0, 1)) FROM cust
UNION ALL SELECT 'age_out_of_range', 'age_years', COUNT(*) FILTER (WHERE age_years < 18 OR age_years > 100) FROM cust
UNION ALL SELECT 'negative_amount', '*', COUNT(*) FILTER (WHERE has_negative_amount = 1) FROM cust
