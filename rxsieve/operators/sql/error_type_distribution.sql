SELECT
    data_quality_flag,
    count(claim_id) AS claim_count,
    sum(paid_amount)::DECIMAL(20, 2) AS total_paid
FROM claims
WHERE ${is_flagged}
GROUP BY ALL
