SELECT * REPLACE (coalesce(data_quality_flag, ${broken_rule_list}[1], 'CLEAN') AS data_quality_flag)
FROM claims
