SELECT
    claim_id, member_id, dispensing_date, paid_amount,
    coalesce(array_to_string(broken, ','), '') AS broken_rules,
    len(broken)::INTEGER AS broken_count,
    if(len(broken) = 0, 'ACCEPTED', 'QUARANTINED') AS destination
FROM (SELECT *, ${broken_rule_list} AS broken FROM claims)
