WITH d AS (SELECT DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS d FROM instalment_payments)
SELECT COUNT(d) AS n_delay, AVG(d) AS mean_delay, stddev_samp(d) AS stddev_delay, MIN(d) AS min_delay,
       quantile_cont(d, 0.25) AS p25, quantile_cont(d, 0.5) AS median, quantile_cont(d, 0.75) AS p75,
       MAX(d) AS max_delay, (COUNT(*) FILTER (WHERE d > 0)) / COUNT(*)::DOUBLE AS late_share
FROM d
