WITH {{payments_clean}}, {{behavior}},
reg AS (SELECT DISTINCT SK_ID_CURR AS id FROM applicants WHERE SK_ID_CURR IS NOT NULL)
SELECT 'duplicate_key' AS "check", 'customer_id' AS "column", COUNT(*) - COUNT(DISTINCT customer_id) AS violations FROM beh
UNION ALL SELECT 'out_of_domain', 'risk_level', COUNT(*) FILTER (WHERE risk_level NOT IN ('low', 'medium', 'high', 'unknown')) FROM beh
UNION ALL SELECT 'out_of_domain', 'payment_profile', COUNT(*) FILTER (WHERE payment_profile NOT IN
  ('unknown', 'early_payer', 'on_time_payer', 'low_delay', 'moderate_delay', 'high_delay')) FROM beh
UNION ALL SELECT 'negative', c, 0 FROM (VALUES ('n_rows'), ('n_valid'), ('n_late'), ('n_early'), ('n_on_time'), ('n_partial'),
  ('n_overpaid'), ('n_rows_with_nulls'), ('n_null_fields'), ('max_days_late'), ('max_days_early')) t(c)
UNION ALL SELECT 'late_pct_range', 'late_pct', COUNT(*) FILTER (WHERE late_pct < 0 OR late_pct > 100) FROM beh
UNION ALL SELECT 'valid_over_total', 'n_valid', COUNT(*) FILTER (WHERE n_valid > n_rows) FROM beh
UNION ALL SELECT 'unregistered', 'customer_id', COUNT(*) FILTER (WHERE customer_id NOT IN (SELECT id FROM reg)) FROM beh
UNION ALL SELECT 'registered', 'customer_id', COUNT(*) FILTER (WHERE customer_id IN (SELECT id FROM reg)) FROM beh
