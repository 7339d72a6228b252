ind AS (
  SELECT
    b.*,
    r.past_default, r.contract_type, r.gender, r.income_type, r.education, r.family_status, r.housing, r.occupation,
    r.age_years, r.income,
    CASE WHEN r.customer_id IS NULL THEN 0 ELSE 1 END AS is_registered,
    CASE WHEN r.customer_id IS NULL THEN 'unregistered' ELSE 'registered' END AS registry_status,
    CASE WHEN r.age_years IS NULL THEN 'age_unknown' WHEN r.age_years < 25 THEN 'under_25'
         WHEN r.age_years < 35 THEN '25_34' WHEN r.age_years < 45 THEN '35_44'
         WHEN r.age_years < 60 THEN '45_59' ELSE '60_plus' END AS age_band,
    CASE WHEN r.income IS NULL THEN 'income_unknown' WHEN r.income <= 30000 THEN 'to_30k'
         WHEN r.income <= 60000 THEN '30k_60k' WHEN r.income <= 120000 THEN '60k_120k'
         WHEN r.income <= 240000 THEN '120k_240k' ELSE 'over_240k' END AS income_band,
    CASE WHEN r.customer_id IS NULL THEN 'unavailable'
         WHEN r.has_email = 1 THEN 'email'
         WHEN r.has_reachable_mobile = 1 OR r.has_mobile = 1 THEN 'mobile'
         WHEN r.has_phone = 1 THEN 'phone'
         ELSE 'unidentified' END AS contact_channel,
    CASE WHEN b.risk_level = 'high' AND b.max_days_late >= 30 THEN 'top'
         WHEN b.risk_level = 'high' THEN 'high'
         WHEN b.risk_level = 'medium' THEN 'medium'
         WHEN b.risk_level = 'unknown' THEN 'review'
         ELSE 'low' END AS contact_priority,
    CASE WHEN b.risk_level IN ('high', 'medium', 'unknown') THEN 1 ELSE 0 END AS is_prioritized,
    CASE WHEN b.risk_level = 'high' THEN 'reinforced_reminder'
         WHEN b.risk_level = 'medium' THEN 'standard_reminder'
         WHEN b.risk_level = 'low' AND b.payment_profile = 'early_payer' THEN 'relationship_message'
         WHEN b.risk_level = 'low' THEN 'gentle_reminder'
         ELSE 'review_payment_data' END AS contact_action,
    CASE WHEN b.risk_level IN ('high', 'medium') THEN 'priority'
         WHEN b.risk_level = 'unknown' THEN 'review' ELSE 'monitoring' END AS business_group,
    CASE WHEN b.risk_level IN ('high', 'medium') THEN b.total_due ELSE 0.0 END AS prioritized_amount
  FROM beh b LEFT JOIN reg1 r ON b.customer_id = r.customer_id
)
