WITH calendar AS (
    SELECT plan_type, unnest(${claim_months}) AS month_start
    FROM (SELECT DISTINCT plan_type FROM claims WHERE dispensing_date IS NOT NULL)
),
monthly AS (
    SELECT
        k.plan_type,
        month_start,
        count(dispensing_date) AS total_claims,
        coalesce(sum(plan_paid_amount), 0)::DECIMAL(20, 2) AS total_plan_paid
    FROM calendar k
    LEFT JOIN claims c
        ON c.plan_type IS NOT DISTINCT FROM k.plan_type AND ${dispensing_month} = month_start
    GROUP BY ALL
)
SELECT
    *,
    sum(total_plan_paid) OVER (
        PARTITION BY plan_type, year(month_start) ORDER BY month_start
    )::DECIMAL(20, 2) AS ytd_plan_paid,
    lag(total_plan_paid, 12) OVER (PARTITION BY plan_type ORDER BY month_start)
        AS prior_year_plan_paid,
    (total_plan_paid - prior_year_plan_paid)::DOUBLE / nullif(prior_year_plan_paid, 0)::DOUBLE
        AS yoy_change
FROM monthly
