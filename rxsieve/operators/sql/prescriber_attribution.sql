WITH named AS (
    SELECT *, if(prescriber_npi NOT SIMILAR TO ' *', prescriber_npi, NULL) AS own FROM claims
),
attributed AS (
    SELECT own, plan_paid_amount, (
        SELECT first(l.own ORDER BY l.dispensing_date DESC, l.own)
        FROM named l
        WHERE b.own IS NULL AND l.own IS NOT NULL
          AND l.member_id = b.member_id AND l.ndc_code = b.ndc_code
          AND l.dispensing_date <= b.dispensing_date
    ) AS borrowed
    FROM named b
)
SELECT
    coalesce(own, borrowed) AS prescriber_npi,
    count(*) AS total_claims,
    count(borrowed) AS inferred_claims,
    coalesce(sum(plan_paid_amount), 0)::DECIMAL(20, 2) AS total_plan_paid,
    coalesce(sum(plan_paid_amount) FILTER (borrowed IS NOT NULL), 0)::DECIMAL(20, 2)
        AS inferred_plan_paid
FROM attributed
GROUP BY ALL
