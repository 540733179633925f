SELECT * FROM (
    SELECT
        member_id, ndc_code, dispensing_date,
        count(*) - count(message_id) AS stored_claims,
        count(message_id) AS submissions,
        min(sent_at) AS first_sent_at,
        max(sent_at) AS last_sent_at,
        sum(paid_amount) FILTER (message_id IS NOT NULL)::DECIMAL(20, 2) AS submitted_paid
    FROM (SELECT * FROM claims UNION ALL BY NAME ${submissions})
    GROUP BY ALL
)
WHERE submissions >= 1 AND stored_claims + submissions >= 2
