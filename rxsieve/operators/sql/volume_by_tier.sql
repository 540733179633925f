SELECT
    drug_tier,
    coalesce(list_position(['Tier 1', 'Tier 2', 'Tier 3', 'Tier 4', 'Specialty'], drug_tier), 6)
        AS tier_order,
    count(claim_id) AS claim_count,
    sum(paid_amount)::DECIMAL(20, 2) AS total_paid
FROM claims
GROUP BY ALL
