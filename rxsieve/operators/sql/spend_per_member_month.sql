WITH calendar AS (
    SELECT unnest(${claim_months}) AS month_start, plan_type
    FROM unnest(['Commercial', 'Medicare Part D', 'Medicaid']) plans(plan_type)
),
figures AS (
    SELECT
        *,
        (
            SELECT count(DISTINCT member_id)
            FROM member_coverage m
            WHERE m.plan_type = k.plan_type
              AND covered_from <= last_day(month_start)
              AND (covered_to IS NULL OR covered_to >= greatest(covered_from, month_start))
        ) AS enrolled_members,
        (
            SELECT coalesce(sum(plan_paid_amount), 0)::DECIMAL(20, 2)
            FROM claims c
            WHERE c.plan_type = k.plan_type
              AND claim_status = 'Paid'
              AND ${dispensing_month} = month_start
        ) AS total_plan_paid
    FROM calendar k
)
SELECT
    *,
    round((total_plan_paid * 1000)::HUGEINT // nullif(enrolled_members, 0) * 0.001, 2)
        ::DECIMAL(20, 2) AS plan_paid_per_member
FROM figures
