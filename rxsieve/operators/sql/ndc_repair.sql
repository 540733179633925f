WITH damaged AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no, claim_id, drug_name, ndc_code,
        regexp_replace(ndc_code, '[^0-9]', '', 'g') AS digits,
        (SELECT d.ndc_code FROM drug_catalog d
            WHERE d.ndc_code = if(length(digits) = 10, '0' || digits, digits)) AS by_digits
    FROM claims
    WHERE coalesce(ndc_code, '') NOT SIMILAR TO '[0-9]{11}'
),
namesakes AS (
    -- DuckDB measures edits in bytes, so wider characters are replaced by a one-byte stand-in.
    SELECT
        row_no,
        d.ndc_code AS code,
        levenshtein(regexp_replace(c.ndc_code, '[^[:ascii:]]', '?', 'g'), d.ndc_code) AS edits,
        edits = min(edits) OVER (PARTITION BY row_no) AND edits <= 2 AS is_nearest
    FROM damaged c JOIN drug_catalog d
        ON translate(trim(c.drug_name, ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
         = translate(trim(d.drug_name, ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
),
proposals AS (
    SELECT
        row_no,
        if(count(*) = 1, min(code), NULL) AS by_name,
        if(count_if(is_nearest) = 1, min(code) FILTER (is_nearest), NULL) AS by_distance
    FROM namesakes
    GROUP BY row_no
)
SELECT
    claim_id, drug_name, ndc_code,
    coalesce(by_digits, by_name, by_distance) AS repaired_ndc,
    CASE repaired_ndc
        WHEN by_digits THEN 'DIGITS'
        WHEN by_name THEN 'NAME'
        WHEN by_distance THEN 'NEAREST'
        ELSE 'NONE'
    END AS repair_basis
FROM damaged LEFT JOIN proposals USING (row_no)
