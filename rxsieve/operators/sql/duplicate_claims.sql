SELECT
    claim_id, member_id, ndc_code, dispensing_date, paid_amount, occurrence_number
FROM (${numbered_within_fill})
WHERE occurrence_number >= 2
