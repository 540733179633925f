WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY plan_type, month_start ORDER BY total_paid DESC)::INTEGER
            AS spend_rank
    FROM (
        SELECT
            plan_type, ${dispensing_month} AS month_start, drug_name,
            sum(paid_amount)::DECIMAL(20, 2) AS total_paid
        FROM claims
        WHERE dispensing_date IS NOT NULL AND paid_amount IS NOT NULL
        GROUP BY ALL
    )
)
SELECT this.*, earlier.spend_rank AS previous_rank
FROM ranked this
LEFT JOIN ranked earlier
    ON earlier.plan_type IS NOT DISTINCT FROM this.plan_type
    AND earlier.drug_name IS NOT DISTINCT FROM this.drug_name
    AND earlier.month_start = this.month_start - INTERVAL 1 MONTH
WHERE this.spend_rank <= 10
