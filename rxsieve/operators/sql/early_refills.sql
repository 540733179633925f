SELECT
    member_id, ndc_code, dispensing_date,
    lag(dispensing_date) OVER by_date AS previous_date,
    lag(max(days_supply)) OVER by_date AS previous_supply,
    (dispensing_date - previous_date)::INTEGER AS days_since,
    sum(plan_paid_amount)::DECIMAL(20, 2) AS plan_paid
FROM claims
WHERE claim_status = 'Paid'
  AND member_id IS NOT NULL AND ndc_code IS NOT NULL AND dispensing_date IS NOT NULL
GROUP BY member_id, ndc_code, dispensing_date
WINDOW by_date AS (PARTITION BY member_id, ndc_code ORDER BY dispensing_date)
QUALIFY previous_supply > 0 AND days_since < 0.75 * previous_supply
