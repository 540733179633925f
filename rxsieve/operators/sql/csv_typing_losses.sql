WITH parsed AS (${parsed_lines}),
cells AS (
    SELECT file_name, unnest([
        {column_name: 'member_dob', field: f[3], gone: member_dob IS NULL},
        {column_name: 'days_supply', field: f[9], gone: days_supply IS NULL},
        {column_name: 'quantity_dispensed', field: f[10], gone: quantity_dispensed IS NULL},
        {column_name: 'dispensing_date', field: f[13], gone: dispensing_date IS NULL},
        {column_name: 'claim_submission_date', field: f[14], gone: claim_submission_date IS NULL},
        {column_name: 'paid_amount', field: f[15], gone: paid_amount IS NULL},
        {column_name: 'copay_amount', field: f[16], gone: copay_amount IS NULL},
        {column_name: 'plan_paid_amount', field: f[17], gone: plan_paid_amount IS NULL}
    ], recursive := true)
    FROM parsed
)
SELECT
    file_name,
    column_name,
    count(*) FILTER (field IS NULL) AS empty_count,
    count(*) FILTER (NOT gone) AS typed_count,
    count(field) FILTER (gone) AS lost_count,
    min(field) FILTER (gone) AS example_value
FROM cells
GROUP BY ALL
