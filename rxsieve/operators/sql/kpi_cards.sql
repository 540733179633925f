SELECT
    count(*) AS total_claims,
    count(DISTINCT member_id) AS total_members,
    sum(plan_paid_amount)::DECIMAL(20, 2) AS total_plan_paid,
    sum(paid_amount)::DECIMAL(20, 2) AS total_paid,
    coalesce(count_if(${is_flagged}) / count(*), 0) AS error_rate,
    ${error_colour} AS error_band
FROM claims
