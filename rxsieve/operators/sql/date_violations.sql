SELECT
    claim_id, member_id, dispensing_date, claim_submission_date,
    (claim_submission_date - dispensing_date)::INTEGER AS days_between
FROM claims
WHERE days_between < 0
