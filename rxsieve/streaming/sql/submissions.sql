SELECT DISTINCT * FROM claim_messages WHERE message_type = 'SUBMIT'
