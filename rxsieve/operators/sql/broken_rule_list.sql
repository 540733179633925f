-- An expression: the names of the rules that the current row breaks.
list_filter([
    if(coalesce(ndc_code, '') NOT SIMILAR TO '[0-9]{11}', 'INVALID_NDC', NULL),
    if(coalesce(prescriber_npi, '') SIMILAR TO ' *', 'MISSING_NPI', NULL),
    if(dispensing_date > claim_submission_date, 'DATE_MISMATCH', NULL),
    if(paid_amount < copay_amount, 'COPAY_EXCEEDS_PAID', NULL),
    if(${is_formulary_conflict}, 'FORMULARY_CONFLICT', NULL)
], lambda name: name IS NOT NULL)
