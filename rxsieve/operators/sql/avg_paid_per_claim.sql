SELECT plan_type, claim_status, avg_paid_per_claim FROM (${claim_measures})
