WITH paid AS (SELECT * FROM claims WHERE claim_status = 'Paid'),
judged AS (
    SELECT
        *,
        occurrence_number > 1 AS is_duplicate,
        NOT is_duplicate AND ${is_formulary_conflict} AS is_conflict
    FROM (WITH claims AS (SELECT * FROM paid) ${numbered_within_fill})
)
SELECT
    plan_type,
    ${dispensing_month} AS month_start,
    count(*) AS paid_claims,
    count(*) FILTER (is_duplicate) AS duplicate_count,
    count(*) FILTER (is_conflict) AS conflict_count,
    coalesce(sum(plan_paid_amount), 0)::DECIMAL(20, 2) AS total_plan_paid,
    coalesce(sum(plan_paid_amount) FILTER (is_duplicate), 0)::DECIMAL(20, 2) AS duplicate_plan_paid,
    coalesce(sum(plan_paid_amount) FILTER (is_conflict), 0)::DECIMAL(20, 2) AS conflict_plan_paid,
    sum(greatest(copay_amount - paid_amount, 0))::DECIMAL(20, 2) AS copay_overage
FROM judged
GROUP BY ALL
