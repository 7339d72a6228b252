WITH {{payments_clean}}, {{behavior}}, {{registry}}, {{indicators}}
SELECT CAST(row_number() OVER (ORDER BY max_days_late DESC, customer_id ASC) AS INTEGER) AS rank,
       customer_id, max_days_late, late_pct, avg_days_late, risk_level, registry_status
FROM ind
ORDER BY max_days_late DESC, customer_id ASC
LIMIT 20
