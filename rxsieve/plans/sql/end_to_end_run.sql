WITH claims AS MATERIALIZED (${load_claims_csv})
SELECT
    (SELECT count(DISTINCT file_name) FROM claim_file_lines) AS file_count,
    (SELECT count(*) FROM claims) AS loaded_rows,
    (SELECT count(*) FROM claim_file_lines WHERE line_text != '')
        - (SELECT count(*) FROM claims)
        - (SELECT count(*) FROM (${accepted_files})) AS quarantined_lines,
    (SELECT count(*) FROM (${ndc_violations})) AS ndc_violations,
    (SELECT count(*) FROM (${date_violations})) AS date_violations,
    (SELECT count(*) FROM (${copay_violations})) AS copay_violations,
    (SELECT count(*) FROM (${formulary_conflicts})) AS formulary_conflicts,
    (SELECT count(*) FROM (${duplicate_claims})) AS duplicate_claims,
    *
FROM (${executive_summary})
