-- The page, name, rows, claims and paid amount of each visual.
SELECT 1, 'kpi_cards', count(*), sum(total_claims), sum(total_paid) FROM (${kpi_cards})
UNION ALL SELECT 1, 'claims_by_status', count(*), sum(claim_count), NULL FROM (${claims_by_status})
UNION ALL SELECT 1, 'monthly_trend', count(*), sum(claim_count), sum(total_paid)
    FROM (${monthly_trend})
UNION ALL SELECT 2, 'flagged_records', count(*), NULL, sum(paid_amount) FROM (${flagged_records})
UNION ALL SELECT 2, 'error_type_distribution', count(*), sum(claim_count), sum(total_paid)
    FROM (${error_type_distribution})
UNION ALL SELECT 2, 'error_rate_by_plan', count(*), sum(claim_count), sum(total_paid)
    FROM (${error_rate_by_plan})
UNION ALL SELECT 3, 'volume_by_tier', count(*), sum(claim_count), sum(total_paid)
    FROM (${volume_by_tier})
UNION ALL SELECT 3, 'top_drugs', count(*), sum(claim_count), sum(total_paid) FROM (${top_drugs})
UNION ALL SELECT 3, 'formulary_breakdown', count(*), sum(claim_count), sum(total_paid)
    FROM (${formulary_breakdown})
