SELECT
    plan_type,
    claim_status,
    count(*) AS total_claims,
    count(claim_id) AS claim_count,
    count(*) FILTER (${is_flagged}) AS flagged_claims_count,
    flagged_claims_count / total_claims AS error_rate,
    sum(paid_amount)::DECIMAL(20, 2) AS total_paid,
    sum(plan_paid_amount)::DECIMAL(20, 2) AS total_plan_paid,
    round((total_paid * 1000)::HUGEINT // total_claims * 0.001, 2)::DECIMAL(10, 2)
        AS avg_paid_per_claim,
    count(DISTINCT member_id) AS total_members
FROM claims
GROUP BY plan_type, claim_status
