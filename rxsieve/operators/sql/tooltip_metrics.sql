SELECT plan_type, claim_status, claim_count, total_paid FROM (${claim_measures})
