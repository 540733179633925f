SELECT
    drug_tier,
    count(claim_id) AS claim_count,
    sum(paid_amount)::DECIMAL(20, 2) AS total_paid,
    round((total_paid * 1000)::HUGEINT // nullif(count(paid_amount), 0) * 0.001, 2)::DECIMAL(10, 2)
        AS avg_paid_per_claim
FROM claims
GROUP BY drug_tier
