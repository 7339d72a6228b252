WITH {{payments_clean}}, {{behavior}}, {{registry}}, {{indicators}}, {{invoices}}, {{reminders}}, {{decisions}}, {{recommend}}
SELECT final_channel, due_date, final_priority, COUNT(*) AS n_messages,
       CAST(round(SUM(CAST(amount AS DECIMAL(38, 6))), 2) AS DOUBLE) AS amount
FROM rec2 WHERE automation_status = 'ready'
GROUP BY 1, 2, 3
