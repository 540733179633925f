WITH rejections AS (
    SELECT
        *,
        sent_at > lag(sent_at) OVER (PARTITION BY pharmacy_id ORDER BY sent_at) + INTERVAL 30 MINUTE
            AS after_pause
    FROM (${submissions})
    WHERE claim_status = 'Rejected' AND pharmacy_id IS NOT NULL
)
SELECT
    pharmacy_id,
    min(sent_at) AS first_sent_at,
    max(sent_at) AS last_sent_at,
    count(*) AS rejection_count,
    count(prior_claim_id) AS retry_count
FROM (
    SELECT
        *,
        count(*) FILTER (after_pause) OVER (PARTITION BY pharmacy_id ORDER BY sent_at) AS burst_no
    FROM rejections
)
GROUP BY pharmacy_id, burst_no
HAVING count(*) >= 3
