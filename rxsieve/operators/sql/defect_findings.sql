SELECT
    data_quality_flag,
    n AS claim_count,
    ((20000 * n + whole) // (2 * whole) * 0.01)::DECIMAL(5, 2) AS pct_of_claims
FROM (
    SELECT data_quality_flag, count(*) AS n, sum(count(*)) OVER () AS whole
    FROM claims
    GROUP BY data_quality_flag
)
WHERE ${is_flagged}
