SELECT
    *,
    year(dispensing_date)::INTEGER AS year,
    quarter(dispensing_date)::INTEGER AS quarter,
    month(dispensing_date)::INTEGER AS month,
    ${dispensing_month} AS month_start
FROM (${with_is_error})
