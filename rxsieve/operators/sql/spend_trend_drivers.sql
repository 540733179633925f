WITH yearly AS (
    SELECT
        plan_type, year(dispensing_date)::INTEGER AS year, ndc_code,
        grouping(ndc_code) = 1 AS whole_plan,
        count(*) AS claims,
        sum(plan_paid_amount)::DECIMAL(20, 2) AS spend
    FROM claims
    WHERE claim_status = 'Paid' AND dispensing_date IS NOT NULL AND plan_paid_amount IS NOT NULL
    GROUP BY plan_type, year, ROLLUP (ndc_code)
),
compared AS (
    SELECT
        this.*,
        prior.claims AS prior_claims,
        prior.spend AS prior_spend,
        round((prior.spend * 1000)::HUGEINT * this.claims // prior.claims * 0.001, 2) AS repriced
    FROM yearly AS this
    JOIN yearly AS prior
        ON this.year = prior.year + 1 AND this.whole_plan = prior.whole_plan
        AND this.plan_type IS NOT DISTINCT FROM prior.plan_type
        AND this.ndc_code IS NOT DISTINCT FROM prior.ndc_code
)
SELECT
    plan_type, year, prior_claims,
    claims AS total_claims,
    prior_spend AS prior_plan_paid,
    spend AS total_plan_paid,
    (spend - prior_spend)::DECIMAL(20, 2) AS spend_change,
    (repriced - prior_spend)::DECIMAL(20, 2) AS volume_effect,
    (sum(if(whole_plan, 0, spend - repriced)) OVER (PARTITION BY plan_type, year))::DECIMAL(20, 2)
        AS price_effect,
    (spend_change - volume_effect - price_effect)::DECIMAL(20, 2) AS mix_effect
FROM compared
QUALIFY whole_plan
