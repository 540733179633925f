SELECT claim_status, count(claim_id) AS claim_count FROM claims GROUP BY ALL
