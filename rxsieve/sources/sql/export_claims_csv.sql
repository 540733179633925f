-- CSV cannot tell empty text from null; everything else survives.
SELECT * REPLACE (
    nullif(claim_id, '') AS claim_id,
    nullif(member_id, '') AS member_id,
    nullif(member_state, '') AS member_state,
    nullif(plan_type, '') AS plan_type,
    nullif(drug_name, '') AS drug_name,
    nullif(ndc_code, '') AS ndc_code,
    nullif(drug_tier, '') AS drug_tier,
    nullif(prescriber_npi, '') AS prescriber_npi,
    nullif(pharmacy_id, '') AS pharmacy_id,
    nullif(formulary_status, '') AS formulary_status,
    nullif(prior_auth_flag, '') AS prior_auth_flag,
    nullif(claim_status, '') AS claim_status,
    nullif(rejection_code, '') AS rejection_code,
    nullif(data_quality_flag, '') AS data_quality_flag
)
FROM claims
