-- Percentages are rounded half up in whole hundredths, since DuckDB divides in floating point.
SELECT
    rejection_code,
    n AS rejection_count,
    ((20000 * n + whole) // (2 * whole) * 0.01)::DECIMAL(5, 2) AS pct_of_rejections
FROM (
    SELECT rejection_code, count(claim_id) AS n, nullif(sum(count(claim_id)) OVER (), 0) AS whole
    FROM claims
    WHERE claim_status = 'Rejected'
    GROUP BY rejection_code
)
