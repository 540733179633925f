WITH memberships AS (
    SELECT plan_paid_amount, unnest([
        'ALL',
        if(${is_flagged}, 'FLAGGED', NULL),
        if(data_quality_flag IN ${defect_list}, data_quality_flag, NULL),
        if(drug_tier IN ('Tier 4', 'Specialty'), 'HIGH_TIERS', 'OTHER_TIERS')
    ]) AS member_of
    FROM claims
),
findings AS (
    SELECT
        finding,
        count(member_of) AS n,
        (coalesce(sum(plan_paid_amount), 0) * 100)::HUGEINT AS cents
    FROM unnest(['ALL', 'FLAGGED', 'HIGH_TIERS', 'OTHER_TIERS'] || ${defect_list}) names(finding)
    LEFT JOIN memberships ON member_of = finding
    GROUP BY finding
)
SELECT
    finding,
    n AS claim_count,
    error_rate_pct AS pct_of_claims,
    (cents * 0.01)::DECIMAL(20, 2) AS total_plan_paid,
    round(100000 * cents // nullif(all_cents, 0) * 0.001, 2)::DECIMAL(10, 2) AS pct_of_plan_paid,
    if(finding = 'FLAGGED', ${quality_grade}, NULL) AS grade
FROM (
    SELECT
        *,
        round(100000 * n // nullif(max(n) OVER (), 0) * 0.001, 2)::DECIMAL(5, 2) AS error_rate_pct,
        sum(cents) FILTER (finding = 'ALL') OVER () AS all_cents
    FROM findings
)
