WITH standardized AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER () AS row_no,
        coalesce(member_id, '') IN ('', 'M000000000') AS unmatched
    FROM (${standardize_claims})
),
members AS (
    SELECT
        member_id AS candidate,
        list(pharmacy_id) FILTER (pharmacy_id <> '') AS pharmacies,
        list(prescriber_npi) FILTER (prescriber_npi <> '') AS prescribers,
        list(ndc_code) FILTER (ndc_code <> '') AS drugs
    FROM standardized
    WHERE NOT unmatched
    GROUP BY member_id
),
scored AS (
    SELECT
        row_no, candidate,
        coalesce(list_contains(pharmacies, pharmacy_id)::INTEGER, 0)
            + coalesce(list_contains(prescribers, prescriber_npi)::INTEGER, 0)
            + coalesce(list_contains(drugs, ndc_code)::INTEGER, 0) AS score,
        score = max(score) OVER (PARTITION BY row_no) AS is_best
    FROM standardized
    JOIN (SELECT DISTINCT member_id AS candidate, member_dob, member_state FROM standardized)
        USING (member_dob, member_state)
    JOIN members USING (candidate)
    WHERE unmatched AND member_state <> ''
)
SELECT
    claim_id, member_id, dispensing_date,
    count(candidate) AS candidate_count,
    max(score) AS best_score,
    CASE
        WHEN coalesce(best_score, 0) = 0 THEN 'NO_MATCH'
        WHEN count_if(is_best) > 1 THEN 'AMBIGUOUS'
        ELSE 'MATCHED'
    END AS outcome,
    if(outcome = 'MATCHED', arg_max(candidate, score), NULL) AS matched_member_id
FROM standardized LEFT JOIN scored USING (row_no)
WHERE unmatched
GROUP BY row_no, claim_id, member_id, dispensing_date
