WITH RECURSIVE links AS (
    SELECT DISTINCT a.claim_id, b.claim_id AS other
    FROM claims a JOIN claims b USING (member_id)
    WHERE a.claim_id != b.claim_id
      AND abs(a.dispensing_date - b.dispensing_date) <= 3
      AND (a.ndc_code = b.ndc_code OR a.drug_name = b.drug_name)
),
reachable AS (
    SELECT claim_id, claim_id AS other FROM links
    UNION
    SELECT r.claim_id, l.other FROM reachable r JOIN links l ON l.claim_id = r.other
)
SELECT claim_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY claim_id
