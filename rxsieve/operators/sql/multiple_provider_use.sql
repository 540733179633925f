SELECT
    member_id, ndc_code,
    make_date(year(dispensing_date), if(quarter(dispensing_date) < 3, 1, 7), 1) AS half_year_start,
    count(DISTINCT pharmacy_id) AS pharmacy_count,
    count(DISTINCT prescriber_npi) FILTER (prescriber_npi NOT SIMILAR TO ' *') AS prescriber_count,
    count(*) AS paid_claims,
    coalesce(sum(plan_paid_amount), 0)::DECIMAL(20, 2) AS total_plan_paid,
    member_id = 'M000000000' AS is_placeholder
FROM claims
WHERE claim_status = 'Paid'
  AND member_id IS NOT NULL AND ndc_code IS NOT NULL AND dispensing_date IS NOT NULL
GROUP BY ALL
HAVING pharmacy_count >= 3 AND prescriber_count >= 3
