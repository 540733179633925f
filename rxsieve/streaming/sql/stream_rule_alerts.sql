SELECT message_id, unnest(${broken_rule_list}) AS rule_name, claim_id, pharmacy_id, sent_at
FROM (SELECT DISTINCT * FROM claim_messages WHERE message_type IN ('SUBMIT', 'CORRECT'))
