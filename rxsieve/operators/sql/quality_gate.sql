WITH judged AS (
    SELECT
        ${broken_rule_list} AS broken,
        broken || [
            if(len(broken) > 0, 'ANY_RULE', NULL),
            if(claim_id || member_id || ndc_code || dispensing_date IS NULL, 'MISSING_KEY', NULL),
            if(paid_amount <> copay_amount + plan_paid_amount, 'UNBALANCED_AMOUNTS', NULL)
        ] AS failed
    FROM claims
),
limits (check_name, allowed) AS (
    SELECT unnest(${defect_list}), 5
    UNION ALL VALUES ('ANY_RULE', 20), ('MISSING_KEY', 2), ('UNBALANCED_AMOUNTS', 5)
),
counted AS (
    SELECT
        *,
        (SELECT count(*) FROM claims) AS total_claims,
        (SELECT count(*) FROM judged WHERE list_contains(failed, check_name)) AS failing_claims
    FROM limits
)
SELECT
    check_name, total_claims, failing_claims,
    round(100000 * failing_claims // nullif(total_claims, 0) * 0.001, 2)::DECIMAL(5, 2)
        AS failing_pct,
    allowed::DECIMAL(5, 2) AS limit_pct,
    total_claims > 0 AND 100 * failing_claims <= allowed * total_claims AS passed
FROM counted
