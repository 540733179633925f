SELECT
    member_id,
    attribute,
    count(*) AS value_count,
    sum(n)::BIGINT AS filled_rows,
    first(value ORDER BY n DESC, value) AS majority_value,
    max(n) AS majority_rows
FROM (
    SELECT member_id, attribute, value, count(*) AS n
    FROM (SELECT member_id, member_dob::VARCHAR AS member_dob, member_state, plan_type FROM claims)
    UNPIVOT (value FOR attribute IN (member_dob, member_state, plan_type))
    WHERE member_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
HAVING count(*) >= 2
