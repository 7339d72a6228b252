rec AS (
  SELECT d.*,
    CASE WHEN is_blocked THEN 'blocked' ELSE 'ready' END AS automation_status,
    CASE WHEN base_priority IN ('blocked', 'high', 'medium_high') THEN base_priority
         WHEN COALESCE(days_to_due, 999) <= 2 AND severity = 'high' THEN 'medium_high'
         WHEN base_priority = 'medium' THEN 'medium'
         ELSE 'low' END AS final_priority
  FROM dec2 d
),
rec2 AS (
  SELECT *,
    CASE WHEN is_blocked THEN 'none' ELSE contact_channel END AS final_channel,
    CASE WHEN is_blocked AND block_reason = 'unregistered' THEN 'registry_review'
         WHEN is_blocked AND block_reason = 'unknown_risk' THEN 'risk_rule_review'
         WHEN is_blocked AND block_reason = 'not_eligible' THEN 'manual_assessment'
         WHEN is_blocked THEN 'manual_review'
         WHEN final_priority = 'high' THEN 'reinforced_reminder'
         WHEN final_priority = 'medium_high' THEN 'preventive_reminder'
         WHEN final_priority = 'medium' THEN 'gentle_reminder'
         WHEN contact_action = 'relationship_message' THEN 'relationship_contact'
         ELSE 'gentle_reminder' END AS final_action
  FROM rec
)
