SELECT finding AS tier_group, claim_count, total_plan_paid, pct_of_claims, pct_of_plan_paid
FROM (${findings_report})
WHERE finding IN ('HIGH_TIERS', 'OTHER_TIERS')
