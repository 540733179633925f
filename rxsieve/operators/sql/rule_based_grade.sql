SELECT
    plan_type,
    month_start,
    count(*) AS total_claims,
    count(*) FILTER ('INVALID_NDC' IN broken) AS invalid_ndc,
    count(*) FILTER ('MISSING_NPI' IN broken) AS missing_npi,
    count(*) FILTER ('DATE_MISMATCH' IN broken) AS date_mismatch,
    count(*) FILTER ('COPAY_EXCEEDS_PAID' IN broken) AS copay_exceeds_paid,
    count(*) FILTER ('FORMULARY_CONFLICT' IN broken) AS formulary_conflict,
    count(*) FILTER (len(broken) > 0) AS failing_claims,
    ((20000 * failing_claims + total_claims) // (2 * total_claims) * 0.01)::DECIMAL(5, 2)
        AS error_rate_pct,
    ${quality_grade} AS data_quality_grade
FROM (SELECT *, ${dispensing_month} AS month_start, ${broken_rule_list} AS broken FROM claims)
GROUP BY plan_type, month_start
