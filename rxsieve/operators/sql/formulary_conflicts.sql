SELECT claim_id, member_id, drug_name, formulary_status, prior_auth_flag, claim_status, paid_amount
FROM claims
WHERE ${is_formulary_conflict}
