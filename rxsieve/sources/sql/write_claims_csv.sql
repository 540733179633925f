SELECT COLUMNS(*)::VARCHAR FROM (${export_claims_csv})
