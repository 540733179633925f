WITH repeated AS (
    SELECT *
    FROM claims
    WHERE claim_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY claim_id) > 1
),
cells AS (
    SELECT
        claim_id,
        unnest(json_keys(to_json(repeated))) AS name,
        unnest(range(22)) AS place,
        unnest(json_extract(to_json(repeated), '$.*'))::VARCHAR AS value
    FROM repeated
),
differing AS (
    SELECT claim_id, string_agg(name, ',' ORDER BY place) AS names
    FROM (SELECT claim_id, name, place FROM cells GROUP BY ALL HAVING count(DISTINCT [value]) > 1)
    GROUP BY claim_id
)
SELECT
    claim_id,
    count(*) AS row_count,
    count(DISTINCT repeated) AS version_count,
    coalesce(any_value(names), '') AS differing_columns
FROM repeated LEFT JOIN differing USING (claim_id)
GROUP BY claim_id
