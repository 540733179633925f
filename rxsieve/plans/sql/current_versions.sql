SELECT * EXCLUDE (message_id, message_type, sent_at, received_at, prior_claim_id)
FROM (${version_messages})
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY sent_at DESC, message_id DESC) = 1
    AND message_type != 'VOID'
