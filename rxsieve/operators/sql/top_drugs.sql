SELECT drug_name, sum(paid_amount)::DECIMAL(20, 2) AS total_paid, count(claim_id) AS claim_count
FROM claims
GROUP BY ALL
ORDER BY total_paid DESC NULLS LAST, drug_name NULLS FIRST
LIMIT 10
