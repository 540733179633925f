SELECT
    plan_selection, claim_status, claim_id, member_id, plan_type, drug_name, data_quality_flag,
    dispensing_date, paid_amount, copay_amount
FROM (${load_claims_csv})
JOIN (VALUES ('All'), ('Commercial'), ('Medicare Part D'), ('Medicaid')) AS choices (plan_selection)
    ON plan_selection IN ('All', plan_type)
WHERE ${is_flagged}
