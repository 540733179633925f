SELECT
    pharmacy_id,
    impossible_claims,
    coalesce(len(lags), 0) AS timed_claims,
    late_claims,
    lags[ceil(0.5 * len(lags))::BIGINT] AS median_days,
    lags[ceil(0.95 * len(lags))::BIGINT] AS p95_days,
    lags[-1] AS max_days
FROM (
    SELECT
        pharmacy_id,
        count(*) FILTER (days < 0) AS impossible_claims,
        count(*) FILTER (days > 3) AS late_claims,
        list(days ORDER BY days) FILTER (days >= 0) AS lags
    FROM (SELECT *, (claim_submission_date - dispensing_date)::INTEGER AS days FROM claims)
    WHERE days IS NOT NULL
    GROUP BY pharmacy_id
)
