WITH loaded AS MATERIALIZED (${load_claims_csv}),
tallies AS (
    SELECT 'All', * FROM (WITH claims AS (FROM loaded) ${visual_tallies})
    UNION ALL SELECT 'Commercial', *
    FROM (WITH claims AS (FROM loaded WHERE plan_type = 'Commercial') ${visual_tallies})
    UNION ALL SELECT 'Medicare Part D', *
    FROM (WITH claims AS (FROM loaded WHERE plan_type = 'Medicare Part D') ${visual_tallies})
    UNION ALL SELECT 'Medicaid', *
    FROM (WITH claims AS (FROM loaded WHERE plan_type = 'Medicaid') ${visual_tallies})
)
SELECT
    plan_selection, page_no, visual, result_rows,
    claim_sum::BIGINT AS result_claims,
    paid_sum::DECIMAL(20, 2) AS result_paid
FROM tallies t(plan_selection, page_no, visual, result_rows, claim_sum, paid_sum)
