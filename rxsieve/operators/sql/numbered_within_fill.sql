SELECT
    *,
    row_number() OVER (
        fill ORDER BY claim_id NULLS FIRST, paid_amount NULLS FIRST, member_dob NULLS FIRST,
        member_state NULLS FIRST, plan_type NULLS FIRST, drug_name NULLS FIRST,
        drug_tier NULLS FIRST, days_supply NULLS FIRST, quantity_dispensed NULLS FIRST,
        prescriber_npi NULLS FIRST, pharmacy_id NULLS FIRST, claim_submission_date NULLS FIRST,
        copay_amount NULLS FIRST, plan_paid_amount NULLS FIRST, formulary_status NULLS FIRST,
        prior_auth_flag NULLS FIRST, claim_status NULLS FIRST, rejection_code NULLS FIRST,
        data_quality_flag NULLS FIRST
    ) AS occurrence_number,
    count(*) OVER fill AS occurrences
FROM claims
WINDOW fill AS (PARTITION BY member_id, ndc_code, dispensing_date)
