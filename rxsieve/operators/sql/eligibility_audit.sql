SELECT * FROM (
    SELECT
        claim_id, member_id, plan_type, dispensing_date, plan_paid_amount,
        CASE
            WHEN NOT EXISTS (FROM member_coverage m WHERE m.member_id = c.member_id)
                THEN 'UNKNOWN_MEMBER'
            WHEN active_plans IS NULL THEN 'NOT_COVERED'
            WHEN NOT coalesce(list_contains(active_plans, plan_type), false) THEN 'OTHER_PLAN'
        END AS reason
    FROM (
        SELECT *, (
            SELECT list(m.plan_type)
            FROM member_coverage m
            WHERE m.member_id = claims.member_id
              AND dispensing_date BETWEEN covered_from AND coalesce(covered_to, dispensing_date)
        ) AS active_plans
        FROM claims
        WHERE claim_status = 'Paid' AND member_id IS NOT NULL AND dispensing_date IS NOT NULL
    ) c
)
WHERE reason IS NOT NULL
