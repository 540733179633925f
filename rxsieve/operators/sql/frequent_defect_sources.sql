SELECT
    pharmacy_id,
    data_quality_flag,
    count(*) AS approx_claims,
    sum(count(*)) OVER ()::BIGINT AS flagged_total
FROM claims
WHERE ${is_flagged}
GROUP BY pharmacy_id, data_quality_flag
QUALIFY approx_claims * 500 >= flagged_total
