WITH states AS (
    SELECT claim_id, sent_at, message_id, message_type,
        if(message_type = 'VOID', [], ${broken_rule_list}) AS broken
    FROM (${version_messages})
    UNION ALL
    SELECT claim_id, NULL, NULL, NULL, flatten(list(${broken_rule_list}))
    FROM claims
    WHERE claim_id IS NOT NULL
    GROUP BY claim_id
),
-- A case and the state that closes it have the same number of sound states before them.
numbered AS (
    SELECT
        *,
        row_number() OVER in_order AS place,
        count(*) FILTER (NOT breaks) OVER in_order - (NOT breaks)::INTEGER AS sound_before
    FROM (SELECT *, rule_name IN broken AS breaks FROM states, unnest(${defect_list}) r (rule_name))
    WINDOW in_order AS (PARTITION BY claim_id, rule_name ORDER BY sent_at NULLS FIRST, message_id)
)
SELECT
    claim_id, rule_name,
    (row_number() OVER (PARTITION BY claim_id, rule_name ORDER BY sound_before))::INTEGER
        AS case_no,
    first(sent_at ORDER BY place) AS opened_at,
    count(*) FILTER (breaks AND message_type = 'CORRECT')
        - (first(message_type ORDER BY place) IS NOT DISTINCT FROM 'CORRECT')::INTEGER
        AS failed_corrections,
    min(sent_at) FILTER (NOT breaks) AS closed_at,
    min(message_type) FILTER (NOT breaks) AS closed_by
FROM numbered
GROUP BY claim_id, rule_name, sound_before
HAVING bool_or(breaks)
