WITH cells AS (
    SELECT column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM claims)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
counted AS (
    SELECT
        column_name,
        value,
        count(*) AS n,
        -- Numbers sort by size; dates and text sort as they are written.
        (if(column_name SIMILAR TO '.*_(amount|supply|dispensed)', value, '0')::DOUBLE, value)
            AS place
    FROM cells
    GROUP BY column_name, value
)
SELECT
    column_name,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (value SIMILAR TO ' *'), 0)::BIGINT AS blank_count,
    count(value) AS distinct_count,
    arg_min(value, place) AS min_value,
    arg_max(value, place) AS max_value,
    arg_min(value, (-n, place)) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM (SELECT column_name FROM (DESCRIBE claims)) LEFT JOIN counted USING (column_name)
GROUP BY column_name
