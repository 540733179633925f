WITH trailing_days AS (
    SELECT
        d.pharmacy_id,
        d.dispensing_date,
        count(*) AS claims_28d,
        count(*) FILTER (${is_flagged}) AS flagged_28d,
        count(DISTINCT member_id) AS members_28d,
        flagged_28d / claims_28d AS error_rate,
        ${error_colour} AS error_band
    FROM (SELECT DISTINCT pharmacy_id, dispensing_date FROM claims) d
    JOIN claims c
        ON c.pharmacy_id = d.pharmacy_id AND d.dispensing_date - c.dispensing_date BETWEEN 0 AND 27
    GROUP BY d.pharmacy_id, d.dispensing_date
)
SELECT
    *,
    coalesce(
        error_band != lag(error_band) OVER (PARTITION BY pharmacy_id ORDER BY dispensing_date),
        false
    ) AS band_changed
FROM trailing_days
