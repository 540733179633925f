WITH proposals AS (SELECT DISTINCT drug_name, ndc_code, repaired_ndc FROM (${ndc_repair})),
recoded AS MATERIALIZED (
    SELECT c.* REPLACE (coalesce(repaired_ndc, c.ndc_code) AS ndc_code)
    FROM (SELECT *, ${broken_rule_list} AS before FROM claims) c
    LEFT JOIN proposals p
        ON p.drug_name IS NOT DISTINCT FROM c.drug_name
        AND p.ndc_code IS NOT DISTINCT FROM c.ndc_code
),
mended AS (
    SELECT * REPLACE (
        coalesce((
            SELECT first(l.prescriber_npi ORDER BY l.dispensing_date DESC, l.prescriber_npi)
            FROM recoded l
            WHERE 'MISSING_NPI' IN c.before AND 'MISSING_NPI' NOT IN l.before
              AND l.member_id = c.member_id AND l.ndc_code = c.ndc_code
              AND l.dispensing_date <= c.dispensing_date
        ), prescriber_npi) AS prescriber_npi,
        if('FORMULARY_CONFLICT' IN before AND EXISTS (
            FROM prior_auths a
            WHERE decision = 'Approved' AND a.member_id = c.member_id AND a.ndc_code = c.ndc_code
              AND dispensing_date BETWEEN valid_from AND coalesce(valid_to, dispensing_date)
        ), 'Y', prior_auth_flag) AS prior_auth_flag
    )
    FROM recoded c
    WHERE len(before) > 0
)
SELECT
    claim_id, member_id, dispensing_date, ndc_code, prescriber_npi, prior_auth_flag,
    array_to_string(before, ',') AS broken_before,
    coalesce(array_to_string(after, ','), '') AS broken_after,
    if(len(after) = 0, 'RELEASED', 'HELD') AS destination
FROM (SELECT *, ${broken_rule_list} AS after FROM mended)
