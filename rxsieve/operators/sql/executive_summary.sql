SELECT
    *,
    try_cast(
        (20000 * total_errors + total_records) // nullif(2 * total_records, 0) * 0.01
        AS DECIMAL(5, 2)
    ) AS error_rate_pct,
    ${quality_grade} AS data_quality_grade
FROM (
    SELECT
        count(claim_id) AS total_records,
        count_if(data_quality_flag IS NOT NULL AND ${is_flagged})::BIGINT AS total_errors
    FROM claims
)
