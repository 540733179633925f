SELECT
    rejection_code,
    count(*) AS rejected_claims,
    count(days) AS resolved_claims,
    resolved_claims / rejected_claims AS resolved_share,
    sum(days) / count(days) AS mean_days
FROM (
    SELECT rejection_code, (
        SELECT min(p.claim_submission_date) - r.claim_submission_date
        FROM claims p
        WHERE p.claim_status = 'Paid' AND p.member_id = r.member_id AND p.ndc_code = r.ndc_code
          AND p.claim_submission_date - r.claim_submission_date BETWEEN 0 AND 14
    ) AS days
    FROM claims r
    WHERE claim_status = 'Rejected'
)
GROUP BY rejection_code
