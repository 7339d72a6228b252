WITH {{postings_once}},
days AS (SELECT DATE '2026-03-02' - CAST(i AS INTEGER) AS day FROM range(1, 29) t(i)),
versions AS (
  SELECT day, invoice_id, arg_max(struct_pack(amount := amount, due_date := due_date), updated_at) AS v
  FROM days JOIN open_invoices ON updated_at < day + INTERVAL 1 DAY GROUP BY ALL
),
paid AS (
  SELECT day, invoice_id, SUM(CAST(round(amount * 100) AS BIGINT)) AS cents
  FROM days JOIN once ON received_at < day + INTERVAL 1 DAY GROUP BY ALL
),
balances AS (
  SELECT day, v.due_date AS due_date, CAST(round(v.amount * 100) AS BIGINT) - COALESCE(cents, 0) AS cents
  FROM versions LEFT JOIN paid USING (day, invoice_id)
)
SELECT days.day, COUNT(cents), COALESCE(SUM(cents), 0) / 100e0, COUNT(cents) FILTER (WHERE due_date <= days.day),
       COALESCE(SUM(cents) FILTER (WHERE due_date <= days.day), 0) / 100e0
FROM days LEFT JOIN balances b ON b.day = days.day AND cents > 0 GROUP BY days.day
