SELECT plan_type, claim_status, flagged_claims_count FROM (${claim_measures})
