SELECT DISTINCT *
FROM claim_messages
WHERE claim_id IS NOT NULL AND message_type IN ('SUBMIT', 'CORRECT', 'REVERSE', 'VOID')
