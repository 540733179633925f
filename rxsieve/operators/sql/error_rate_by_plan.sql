SELECT
    plan_type,
    count_if(${is_flagged}) / count(*) AS error_rate,
    count(claim_id) AS claim_count,
    sum(paid_amount)::DECIMAL(20, 2) AS total_paid
FROM claims
GROUP BY ALL
