SELECT * FROM claims WHERE plan_type IN ('Medicare Part D', 'Medicaid')
