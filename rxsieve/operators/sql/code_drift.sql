WITH shares AS (
    SELECT
        column_name, ${dispensing_month} AS month_start, value,
        (sum(count(*)) OVER (PARTITION BY column_name, month_start))::BIGINT AS total_claims,
        count(*) / total_claims AS share
    FROM claims UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (
            member_state, plan_type, drug_tier, formulary_status, prior_auth_flag, claim_status,
            rejection_code, data_quality_flag
        )
    )
    WHERE dispensing_date IS NOT NULL
    GROUP BY column_name, month_start, value
)
SELECT
    this.column_name, this.month_start, this.total_claims,
    count(*) AS value_count,
    count(*) - count(prior.share) AS new_values,
    sum(greatest(this.share - coalesce(prior.share, 0), 0)) AS drift
FROM shares AS this
LEFT JOIN shares AS prior
    ON prior.column_name = this.column_name AND prior.value IS NOT DISTINCT FROM this.value
    AND prior.month_start = this.month_start - INTERVAL 1 MONTH
WHERE this.month_start - INTERVAL 1 MONTH IN (SELECT month_start FROM shares)
GROUP BY ALL
