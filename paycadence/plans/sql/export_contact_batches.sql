WITH {{payments_clean}}, {{behavior}}, {{registry}}, {{indicators}}, {{invoices}}, {{reminders}}, {{decisions}}, {{recommend}}
SELECT final_channel, due_date, COUNT(*) AS n_rows FROM rec2 WHERE automation_status = 'ready' GROUP BY 1, 2
