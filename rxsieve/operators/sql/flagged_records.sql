SELECT
    claim_id, member_id, plan_type, drug_name, data_quality_flag, dispensing_date, paid_amount,
    copay_amount
FROM claims
WHERE ${is_flagged}
