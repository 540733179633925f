SELECT
    plan_type,
    claim_status,
    count(*) AS total_claims,
    count(*) FILTER (${is_flagged}) AS flagged_claims,
    flagged_claims / total_claims AS error_rate,
    sum(paid_amount)::DECIMAL(20, 2) AS total_paid,
    sum(plan_paid_amount)::DECIMAL(20, 2) AS total_plan_paid
FROM (${current_versions})
GROUP BY plan_type, claim_status
