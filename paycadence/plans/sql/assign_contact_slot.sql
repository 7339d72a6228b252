WITH {{payments_clean}}, {{behavior}},
h AS (
  SELECT customer_id, risk_level,
         CAST(('0x' || substr(md5(CAST(customer_id AS VARCHAR)), 1, 8))::UBIGINT AS BIGINT) AS hash_value
  FROM beh
),
s AS (
  SELECT *, CAST(CASE risk_level WHEN 'high' THEN 1 + hash_value % 3 WHEN 'medium' THEN 2 + hash_value % 4
                                 WHEN 'low' THEN 3 + hash_value % 5 ELSE 2 END AS INTEGER) AS slot_day
  FROM h
)
SELECT customer_id, risk_level, hash_value, slot_day, CAST(DATE '2026-03-02' + slot_day AS DATE) AS contact_date FROM s
