WITH segments AS (
    SELECT
        plan_type, member_state, drug_tier, pharmacy_id, month_start,
        count(*) AS total_claims,
        count(*) FILTER (${is_flagged}) AS flagged_claims,
        5 - bit_count(grouping(plan_type, member_state, drug_tier, pharmacy_id, month_start))
            AS fixed,
        (SELECT count(*) FROM claims) AS all_claims,
        (SELECT count(*) FROM claims WHERE ${is_flagged}) AS all_flagged
    FROM (SELECT *, ${dispensing_month} AS month_start FROM claims)
    GROUP BY CUBE (plan_type, member_state, drug_tier, pharmacy_id, month_start)
)
SELECT
    * EXCLUDE (fixed, all_claims, all_flagged),
    flagged_claims / total_claims AS error_rate,
    error_rate / (all_flagged / all_claims) AS lift
FROM segments
WHERE fixed BETWEEN 1 AND 3
  AND fixed = list_count([plan_type, member_state, drug_tier, pharmacy_id, month_start::VARCHAR])
  AND total_claims >= 50
  AND all_flagged > 0
  AND 2 * flagged_claims::HUGEINT * all_claims >= 3 * total_claims::HUGEINT * all_flagged
