-- An expression: every month from the first dispensing date to the last.
(
    SELECT generate_series(
        min(${dispensing_month}), max(${dispensing_month}), INTERVAL 1 MONTH
    )::DATE[]
    FROM claims
)
