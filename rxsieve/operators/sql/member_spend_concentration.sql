WITH members AS (
    SELECT
        coalesce(sum(plan_paid_amount), 0) AS spend,
        coalesce(sum(plan_paid_amount) FILTER (drug_tier IN ('Tier 4', 'Specialty')), 0) AS high,
        row_number() OVER (ORDER BY spend DESC, member_id) AS r,
        count(*) OVER () AS n
    FROM claims
    WHERE member_id IS NOT NULL
    GROUP BY member_id
)
SELECT
    ((100 * r + n - 1) // n)::INTEGER AS percentile_band,
    count(*) AS member_count,
    sum(spend)::DECIMAL(20, 2) AS total_plan_paid,
    sum(high)::DECIMAL(20, 2) AS high_tier_plan_paid,
    sum(sum(spend)) OVER (ORDER BY percentile_band)::DOUBLE
        / nullif(sum(sum(spend)) OVER (), 0)::DOUBLE AS cumulative_share
FROM members
GROUP BY percentile_band
