SELECT * FROM (
    SELECT claim_id, member_id, unnest([
        if(paid_amount != copay_amount + plan_paid_amount, 'AMOUNTS', NULL),
        if(claim_status = 'Rejected' AND coalesce(rejection_code, '') = '', 'CODE_MISSING', NULL),
        if(claim_status IN ('Paid', 'Reversed') AND rejection_code != '', 'CODE_UNEXPECTED', NULL),
        if(prescriber_npi NOT SIMILAR TO ' *|[0-9]{10}', 'NPI_FORMAT', NULL),
        if(plan_type NOT IN ('Commercial', 'Medicare Part D', 'Medicaid'), 'PLAN_TYPE', NULL),
        if(drug_tier NOT SIMILAR TO 'Tier [1-4]|Specialty', 'DRUG_TIER', NULL),
        if(formulary_status NOT IN ('On-Formulary', 'Off-Formulary'), 'FORMULARY_STATUS', NULL),
        if(prior_auth_flag NOT IN ('Y', 'N'), 'PRIOR_AUTH_FLAG', NULL),
        if(claim_status NOT IN ('Paid', 'Rejected', 'Reversed'), 'CLAIM_STATUS', NULL)
    ]) AS problem
    FROM claims
)
WHERE problem IS NOT NULL
