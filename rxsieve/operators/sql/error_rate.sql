SELECT plan_type, claim_status, error_rate FROM (${claim_measures})
