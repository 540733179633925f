SELECT
    claim_id, member_id, ndc_code, dispensing_date, plan_paid_amount, auth_id,
    if(
        prior_auth_flag = 'Y',
        if(auth_id IS NULL, 'FLAG_WITHOUT_AUTH', 'CONFIRMED'),
        if(auth_id IS NULL, 'UNAUTHORIZED', 'AUTH_WITHOUT_FLAG')
    ) AS finding
FROM (
    SELECT *, (
        SELECT min(auth_id)
        FROM prior_auths a
        WHERE decision = 'Approved' AND a.member_id = c.member_id AND a.ndc_code = c.ndc_code
          AND dispensing_date BETWEEN valid_from AND coalesce(valid_to, dispensing_date)
    ) AS auth_id
    FROM claims c
    WHERE claim_status = 'Paid' AND (formulary_status = 'Off-Formulary' OR prior_auth_flag = 'Y')
)
