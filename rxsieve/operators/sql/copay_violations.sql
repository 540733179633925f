SELECT
    claim_id, member_id, paid_amount, copay_amount, plan_paid_amount,
    (copay_amount - paid_amount)::DECIMAL(11, 2) AS overage_amount
FROM claims
WHERE overage_amount > 0
