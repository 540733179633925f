SELECT
    coalesce(nullif(concat_ws(
        ',',
        if(grouping(plan_type) = 0, 'plan_type', NULL),
        if(grouping(claim_status) = 0, 'claim_status', NULL),
        if(grouping(drug_tier) = 0, 'drug_tier', NULL),
        if(grouping(month_start) = 0, 'month_start', NULL)
    ), ''), 'total') AS grouped_by,
    plan_type,
    claim_status,
    drug_tier,
    month_start,
    count(*) AS total_claims,
    count(DISTINCT member_id) AS total_members,
    count_if(${is_flagged}) / count(*) AS error_rate,
    sum(paid_amount)::DECIMAL(20, 2) AS total_paid,
    sum(plan_paid_amount)::DECIMAL(20, 2) AS total_plan_paid
FROM (SELECT *, ${dispensing_month} AS month_start FROM claims)
GROUP BY CUBE (plan_type, claim_status, drug_tier, month_start)
HAVING count(*) > 0
