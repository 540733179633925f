SELECT
    count_if(claim_id IS NULL)::BIGINT AS null_claim_id,
    count_if(member_id IS NULL)::BIGINT AS null_member_id,
    count_if(member_dob IS NULL)::BIGINT AS null_member_dob,
    count_if(plan_type IS NULL)::BIGINT AS null_plan_type,
    count_if(ndc_code IS NULL)::BIGINT AS null_ndc_code,
    count_if(drug_tier IS NULL)::BIGINT AS null_drug_tier,
    count_if(coalesce(prescriber_npi, '') SIMILAR TO ' *')::BIGINT AS missing_prescriber_npi,
    count_if(dispensing_date IS NULL)::BIGINT AS null_dispensing_date,
    count_if(claim_submission_date IS NULL)::BIGINT AS null_submission_date,
    count_if(paid_amount IS NULL)::BIGINT AS null_paid_amount,
    count_if(copay_amount IS NULL)::BIGINT AS null_copay_amount,
    count_if(plan_paid_amount IS NULL)::BIGINT AS null_plan_paid_amount
FROM claims
