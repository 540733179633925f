SELECT
    pharmacy_id,
    count(*) AS total_claims,
    count(DISTINCT member_id) AS total_members,
    sum(paid_amount)::DECIMAL(20, 2) AS total_paid,
    count(*) FILTER (claim_status = 'Rejected') AS rejected_claims,
    count(*) FILTER (${is_formulary_conflict}) AS conflict_claims,
    ((20000 * count_if(${is_flagged}) + total_claims) // (2 * total_claims) * 0.01)::DECIMAL(5, 2)
        AS error_rate_pct,
    ${quality_grade} AS data_quality_grade,
    first(data_quality_flag ORDER BY label_rows DESC, data_quality_flag)
        FILTER (data_quality_flag != 'CLEAN') AS top_defect
FROM (
    SELECT *, count(*) OVER (PARTITION BY pharmacy_id, data_quality_flag) AS label_rows FROM claims
)
GROUP BY pharmacy_id
