WITH daily AS (
    SELECT
        dispensing_date,
        defect,
        count(*) AS total_claims,
        count(*) FILTER (data_quality_flag = defect) AS defect_claims
    FROM (SELECT *, unnest(${defect_list}) AS defect FROM claims WHERE dispensing_date IS NOT NULL)
    GROUP BY ALL
)
SELECT
    *,
    sum(defect_claims) OVER earlier / sum(total_claims) OVER earlier AS baseline_rate,
    baseline_rate + 3 * sqrt(baseline_rate * (1 - baseline_rate) / total_claims) AS upper_limit,
    coalesce(defect_claims / total_claims > upper_limit, false) AS is_spike
FROM daily
WINDOW earlier AS (
    PARTITION BY defect ORDER BY dispensing_date
    RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
