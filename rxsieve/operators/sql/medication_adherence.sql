WITH RECURSIVE fills AS (
    SELECT
        member_id, ndc_code, dispensing_date,
        year(dispensing_date)::INTEGER AS year,
        max(if(days_supply BETWEEN 1 AND 366, days_supply, 0)) AS supply,
        row_number() OVER (PARTITION BY member_id, ndc_code, year ORDER BY dispensing_date) AS place
    FROM claims
    WHERE claim_status = 'Paid'
      AND member_id IS NOT NULL AND ndc_code IS NOT NULL AND dispensing_date IS NOT NULL
    GROUP BY member_id, ndc_code, dispensing_date
),
started AS (
    SELECT *, dispensing_date AS start FROM fills WHERE place = 1
    UNION ALL
    SELECT fills.*, greatest(fills.dispensing_date, started.start + started.supply)
    FROM fills JOIN started USING (member_id, ndc_code, year)
    WHERE fills.place = started.place + 1
),
doses AS (
    SELECT *, start + unnest(range(supply) || [NULL])::INTEGER AS taken_on FROM started
)
SELECT
    member_id, ndc_code, year,
    max(place) AS fill_count,
    min(dispensing_date) AS first_fill_date,
    (make_date(year, 12, 31) - first_fill_date + 1)::INTEGER AS period_days,
    (count(*) FILTER (year(taken_on) = year))::INTEGER AS covered_days,
    count(*) FILTER (supply = 0) AS unusable_supplies,
    covered_days / period_days AS covered_share,
    5 * covered_days >= 4 * period_days AS is_adherent,
    member_id = 'M000000000' AS is_placeholder,
    ndc_code NOT SIMILAR TO '[0-9]{11}' AS is_malformed_ndc
FROM doses
GROUP BY member_id, ndc_code, year
HAVING fill_count >= 2
