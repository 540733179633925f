SELECT
    claim_id, ndc_code, paid_amount, problem,
    CASE problem
        WHEN 'BELOW_BAND' THEN low_cost - paid_amount
        WHEN 'ABOVE_BAND' THEN paid_amount - high_cost
    END::DECIMAL(11, 2) AS band_gap
FROM (
    SELECT claim_id, ndc_code, paid_amount, low_cost, high_cost, unnest([
        if(d.ndc_code IS NULL, 'UNKNOWN_NDC', NULL),
        if(c.drug_name != d.drug_name, 'NAME_DIFFERS', NULL),
        if(c.drug_tier != d.drug_tier, 'TIER_DIFFERS', NULL),
        if(paid_amount < low_cost, 'BELOW_BAND', NULL),
        if(paid_amount > high_cost, 'ABOVE_BAND', NULL)
    ]) AS problem
    FROM claims c LEFT JOIN drug_catalog d USING (ndc_code)
    WHERE c.ndc_code SIMILAR TO '[0-9]{11}'
)
WHERE problem IS NOT NULL
