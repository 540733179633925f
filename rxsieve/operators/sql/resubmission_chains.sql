-- Walks down from the roots, so claims in or behind a circle are never reached.
WITH RECURSIVE submitted AS (
    SELECT claim_id, prior_claim_id, claim_status
    FROM claim_messages
    WHERE message_type = 'SUBMIT' AND claim_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY sent_at, message_id) = 1
),
traced AS (
    SELECT
        claim_id,
        coalesce(prior_claim_id, claim_id) AS root_claim_id,
        (prior_claim_id IS NOT NULL)::INTEGER AS retry_depth
    FROM submitted
    WHERE prior_claim_id IS NULL OR prior_claim_id NOT IN (SELECT claim_id FROM submitted)
    UNION ALL
    SELECT s.claim_id, root_claim_id, retry_depth + 1
    FROM submitted s JOIN traced t ON s.prior_claim_id = t.claim_id
),
chains AS (
    SELECT
        root_claim_id,
        count(*) AS chain_size,
        coalesce(bool_or(claim_status = 'Paid'), false) AS chain_paid
    FROM traced JOIN submitted USING (claim_id)
    GROUP BY root_claim_id
)
SELECT claim_id, root_claim_id, retry_depth, chain_size, chain_paid
FROM submitted LEFT JOIN traced USING (claim_id) LEFT JOIN chains USING (root_claim_id)
