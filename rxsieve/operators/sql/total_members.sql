SELECT plan_type, claim_status, total_members FROM (${claim_measures})
