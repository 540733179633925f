WITH listed AS (
    SELECT
        claims AS given,
        ['Commercial', 'Medicare Part D', 'Medicaid'] AS plans,
        ['Tier 1', 'Tier 2', 'Tier 3', 'Tier 4', 'Specialty'] AS tiers,
        ['On-Formulary', 'Off-Formulary'] AS formularies,
        ['Paid', 'Rejected', 'Reversed'] AS statuses,
        [
            'NDC_NOT_COVERED', 'PA_REQUIRED', 'REFILL_TOO_SOON', 'MEMBER_NOT_ELIGIBLE',
            'QTY_LIMIT_EXCEEDED', 'DUPLICATE_CLAIM'
        ] AS rejections,
        ['CLEAN'] || ${defect_list} AS labels,
        '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$' AS padding,
        list_transform(
            [claim_id, member_id, member_state, pharmacy_id],
            lambda id: translate(
                regexp_replace(id, padding, '', 'g'),
                'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
            )
        ) AS ids,
        regexp_replace(ndc_code, padding, '', 'g') AS code,
        replace(code, '-', '') AS digits,
        regexp_replace(prescriber_npi, padding, '', 'g') AS npi
    FROM claims
),
matched AS (
    SELECT
        *,
        list_transform(
            [
                (given.plan_type, plans), (given.drug_tier, tiers),
                (given.formulary_status, formularies), (given.prior_auth_flag, ['Y', 'N']),
                (given.claim_status, statuses), (given.rejection_code, rejections),
                (given.data_quality_flag, labels)
            ],
            lambda pair: coalesce(
                list_filter(
                    pair[2],
                    lambda each: lower(each) = lower(regexp_replace(pair[1], padding, '', 'g'))
                )[1],
                pair[1]
            )
        ) AS spelt
    FROM listed
),
standard AS (
    SELECT
        given,
        given.* REPLACE (
            ids[1] AS claim_id, ids[2] AS member_id, ids[3] AS member_state, ids[4] AS pharmacy_id,
            spelt[1] AS plan_type, spelt[2] AS drug_tier, spelt[3] AS formulary_status,
            spelt[4] AS prior_auth_flag, spelt[5] AS claim_status, spelt[6] AS rejection_code,
            spelt[7] AS data_quality_flag,
            if(npi SIMILAR TO '[0-9]{10}', npi, given.prescriber_npi) AS prescriber_npi,
            CASE regexp_replace(code, '[0-9]', '9', 'g')
                WHEN '99999999999' THEN digits
                WHEN '99999-9999-99' THEN digits
                WHEN '9999-9999-99' THEN '0' || digits
                WHEN '99999-999-99' THEN digits[:5] || '0' || digits[6:]
                WHEN '99999-9999-9' THEN digits[:9] || '0' || digits[10:]
                ELSE given.ndc_code
            END AS ndc_code
        )
    FROM matched
)
SELECT
    * EXCLUDE (given),
    concat_ws(
        ',',
        if(claim_id <> given.claim_id, 'claim_id', NULL),
        if(member_id <> given.member_id, 'member_id', NULL),
        if(member_state <> given.member_state, 'member_state', NULL),
        if(plan_type <> given.plan_type, 'plan_type', NULL),
        if(ndc_code <> given.ndc_code, 'ndc_code', NULL),
        if(drug_tier <> given.drug_tier, 'drug_tier', NULL),
        if(prescriber_npi <> given.prescriber_npi, 'prescriber_npi', NULL),
        if(pharmacy_id <> given.pharmacy_id, 'pharmacy_id', NULL),
        if(formulary_status <> given.formulary_status, 'formulary_status', NULL),
        if(prior_auth_flag <> given.prior_auth_flag, 'prior_auth_flag', NULL),
        if(claim_status <> given.claim_status, 'claim_status', NULL),
        if(rejection_code <> given.rejection_code, 'rejection_code', NULL),
        if(data_quality_flag <> given.data_quality_flag, 'data_quality_flag', NULL)
    ) AS respelled_columns
FROM standard
