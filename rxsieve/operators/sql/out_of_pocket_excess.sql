WITH charged AS (
    SELECT
        member_id, dispensing_date, copay_amount,
        year(dispensing_date)::INTEGER AS year,
        if(year = 2025, 2000, 2100)::DECIMAL(20, 2) AS yearly_cap,
        sum(copay_amount) OVER (PARTITION BY member_id, year ORDER BY dispensing_date) AS so_far
    FROM (SELECT DISTINCT * FROM claims)
    WHERE claim_status = 'Paid' AND plan_type = 'Medicare Part D' AND member_id IS NOT NULL
      AND year >= 2025
)
SELECT
    member_id, year, yearly_cap,
    min(dispensing_date) FILTER (so_far > yearly_cap) AS cap_passed_on,
    sum(copay_amount)::DECIMAL(20, 2) AS total_copay,
    (total_copay - yearly_cap)::DECIMAL(20, 2) AS excess_copay,
    year > 2026 AS is_cap_assumed,
    member_id = 'M000000000' AS is_placeholder
FROM charged
GROUP BY member_id, year, yearly_cap
HAVING total_copay > yearly_cap
