SELECT
    r.message_id AS reversal_id,
    r.claim_id,
    r.sent_at AS reversed_at,
    s.message_id AS submit_id,
    s.plan_paid_amount,
    (epoch_us(r.sent_at) - epoch_us(s.sent_at)) // 1000000 AS seconds_between
FROM (SELECT DISTINCT * FROM claim_messages WHERE message_type = 'REVERSE') r
LEFT JOIN (${submissions}) s
    ON s.claim_id = r.claim_id AND r.sent_at BETWEEN s.sent_at AND s.sent_at + INTERVAL 168 HOUR
