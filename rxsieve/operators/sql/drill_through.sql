${flagged_records}
  AND claim_status = 'Rejected'
  AND plan_type IN ('Medicare Part D', 'Medicaid')
