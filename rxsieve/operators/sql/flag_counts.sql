WITH summary AS (${flag_summary})
SELECT
    data_quality_flag,
    count(*) AS row_count,
    (SELECT records FROM summary) AS records,
    (SELECT flagged_records FROM summary) AS flagged_records,
    (SELECT flagged_pct FROM summary) AS flagged_pct
FROM claims
WHERE data_quality_flag IS NOT NULL
GROUP BY data_quality_flag
