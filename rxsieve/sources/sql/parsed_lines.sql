-- The lines that give a claim: their unquoted fields as the list f, and the typed columns.
WITH tokenized AS (
    SELECT
        file_name,
        line_text,
        regexp_extract_all(line_text || ',', '(?:"(?:[^"]|"")*"|[^",][^,]*|),') AS tokens
    FROM claim_file_lines
    WHERE line_no > 1 AND file_name IN (${accepted_files})
),
unquoted AS (
    SELECT
        file_name,
        [nullif(if(t[1] = '"', replace(t[2:-3], '""', '"'), t[:-2]), '') FOR t IN tokens] AS f
    FROM tokenized
    WHERE len(tokens) = 22 AND array_to_string(tokens, '') = line_text || ','
),
readings AS (
    SELECT
        *,
        [
            if(x SIMILAR TO '\d{4}-\d\d-\d\d' AND x >= '0001', try_cast(x AS DATE), NULL) FOR x IN f
        ] AS as_date,
        [if(x SIMILAR TO '-?\d+', try_cast(x AS INTEGER), NULL) FOR x IN f] AS as_count,
        [
            if(x SIMILAR TO '-?\d+(\.\d\d?)?', try_cast(x AS DECIMAL(10, 2)), NULL) FOR x IN f
        ] AS as_amount
    FROM unquoted
)
SELECT
    f, file_name, f[1] AS claim_id, f[2] AS member_id, as_date[3] AS member_dob,
    f[4] AS member_state, f[5] AS plan_type, f[6] AS drug_name, f[7] AS ndc_code, f[8] AS drug_tier,
    as_count[9] AS days_supply, as_count[10] AS quantity_dispensed, f[11] AS prescriber_npi,
    f[12] AS pharmacy_id, as_date[13] AS dispensing_date, as_date[14] AS claim_submission_date,
    as_amount[15] AS paid_amount, as_amount[16] AS copay_amount, as_amount[17] AS plan_paid_amount,
    f[18] AS formulary_status, f[19] AS prior_auth_flag, f[20] AS claim_status,
    f[21] AS rejection_code, f[22] AS data_quality_flag
FROM readings
