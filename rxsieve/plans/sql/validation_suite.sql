WITH results AS (
    SELECT 1, 'record_count_audit', count(*), NULL FROM (${record_count_audit})
    UNION ALL SELECT 2, 'completeness', count(*), NULL FROM (${completeness})
    UNION ALL SELECT 3, 'ndc_violations', count(*), NULL FROM (${ndc_violations})
    UNION ALL SELECT 4, 'date_violations', count(*), NULL FROM (${date_violations})
    UNION ALL SELECT 5, 'copay_violations', count(*), sum(paid_amount) FROM (${copay_violations})
    UNION ALL SELECT 6, 'formulary_conflicts', count(*), sum(paid_amount)
        FROM (${formulary_conflicts})
    UNION ALL SELECT 7, 'duplicate_claims', count(*), sum(paid_amount) FROM (${duplicate_claims})
    UNION ALL SELECT 8, 'rejection_distribution', count(*), NULL FROM (${rejection_distribution})
    UNION ALL SELECT 9, 'tier_spend', count(*), sum(total_paid) FROM (${tier_spend})
    UNION ALL SELECT 10, 'monthly_volume', count(*), sum(total_paid) FROM (${monthly_volume})
    UNION ALL SELECT 11, 'executive_summary', count(*), NULL FROM (${executive_summary})
)
SELECT check_no, check_name, result_rows, paid::DECIMAL(20, 2) AS result_paid
FROM results r(check_no, check_name, result_rows, paid)
