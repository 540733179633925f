(claim_status = 'Paid' AND prior_auth_flag = 'N' AND formulary_status = 'Off-Formulary')
