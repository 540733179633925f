SELECT plan_type, claim_status, total_claims FROM (${claim_measures})
