SELECT plan_type, claim_status, total_plan_paid FROM (${claim_measures})
