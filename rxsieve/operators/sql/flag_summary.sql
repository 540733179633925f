SELECT
    count(*) AS records,
    count(*) FILTER (${is_flagged}) AS flagged_records,
    ((2000 * flagged_records + records) // nullif(2 * records, 0) * 0.1)::DECIMAL(4, 1)
        AS flagged_pct
FROM claims
