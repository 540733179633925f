['INVALID_NDC', 'MISSING_NPI', 'DATE_MISMATCH', 'COPAY_EXCEEDS_PAID', 'FORMULARY_CONFLICT']
