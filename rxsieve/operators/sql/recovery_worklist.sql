SELECT
    pharmacy_id,
    row_number() OVER largest_first AS work_order,
    claim_id,
    plan_paid_amount,
    sum(plan_paid_amount) OVER largest_first::DECIMAL(20, 2) AS running_amount,
    sum(plan_paid_amount) OVER (PARTITION BY pharmacy_id)::DECIMAL(20, 2) AS pharmacy_amount
FROM claims
WHERE ${is_formulary_conflict} AND plan_paid_amount > 0
WINDOW largest_first AS (
    PARTITION BY pharmacy_id ORDER BY plan_paid_amount DESC, claim_id NULLS FIRST
    ROWS UNBOUNDED PRECEDING
)
QUALIFY running_amount - plan_paid_amount < 0.8 * pharmacy_amount
