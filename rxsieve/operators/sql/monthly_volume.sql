SELECT
    year(month_start)::INTEGER AS claim_year,
    month(month_start)::INTEGER AS claim_month,
    claim_count,
    total_paid
FROM (${monthly_trend})
