SELECT
    claim_id,
    ndc_code,
    CASE
        WHEN ndc_code SIMILAR TO '[0-9]{11}' THEN 'VALID'
        WHEN length(rtrim(ndc_code, ' ')) = 11 THEN 'NON_NUMERIC'
        WHEN ndc_code IS NOT NULL THEN 'INVALID_LENGTH'
        ELSE 'MISSING'
    END AS ndc_validation_status
FROM claims
