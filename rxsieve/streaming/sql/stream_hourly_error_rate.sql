SELECT
    to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start,
    plan_type,
    count(*) AS total_claims,
    count(*) FILTER (${is_flagged}) AS flagged_claims,
    count(*) FILTER (received_at > sent_at + INTERVAL 1 HOUR) AS late_claims,
    flagged_claims / total_claims AS error_rate,
    ${error_colour} AS error_band
FROM (${submissions})
GROUP BY hour_start, plan_type
