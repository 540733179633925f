SELECT
    month_start,
    claim_status,
    count(claim_id) FILTER (NOT merged) AS claim_count_before,
    count(claim_id) FILTER (merged) AS claim_count,
    coalesce(sum(paid_amount) FILTER (NOT merged), 0)::DECIMAL(20, 2) AS total_paid_before,
    coalesce(sum(paid_amount) FILTER (merged), 0)::DECIMAL(20, 2) AS total_paid,
    claim_count != claim_count_before OR total_paid != total_paid_before AS restated
FROM (
    SELECT *, ${dispensing_month} AS month_start, false AS merged FROM claims
    UNION ALL
    SELECT *, ${dispensing_month}, true FROM (${merge_claim_messages})
)
GROUP BY month_start, claim_status
