SELECT
    count(claim_id) AS total_records,
    count(DISTINCT member_id) AS distinct_members,
    min(dispensing_date) AS earliest_dispensing_date,
    max(dispensing_date) AS latest_dispensing_date,
    min(claim_submission_date) AS earliest_submission_date,
    max(claim_submission_date) AS latest_submission_date
FROM claims
