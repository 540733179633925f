WITH files AS (
    SELECT
        file_name,
        count(*) FILTER (line_text != '') AS filled_lines,
        list(line_text ORDER BY line_no) AS content
    FROM claim_file_lines
    GROUP BY file_name
),
decided AS (
    SELECT file_name, filled_lines, CASE
        WHEN file_name NOT IN (${accepted_files}) THEN 'REFUSED'
        WHEN file_name > min(file_name) OVER (PARTITION BY content) THEN 'REPEAT'
        ELSE 'LOADED'
    END AS file_status
    FROM files
)
SELECT
    d.file_name,
    file_status,
    count(c.file_name) AS loaded_rows,
    count(c.file_name) FILTER (${is_flagged}) AS flagged_rows,
    sum(paid_amount)::DECIMAL(20, 2) AS total_paid,
    CASE file_status
        WHEN 'REFUSED' THEN filled_lines
        WHEN 'LOADED' THEN filled_lines - 1 - loaded_rows
        ELSE 0
    END AS quarantined_lines
FROM decided d
LEFT JOIN (${load_claims_csv}) c ON c.file_name = d.file_name AND file_status = 'LOADED'
GROUP BY d.file_name, file_status, filled_lines
