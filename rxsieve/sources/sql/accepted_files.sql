SELECT file_name
FROM claim_file_lines
WHERE line_no = 1
  AND line_text = 'claim_id,member_id,member_dob,member_state,plan_type,drug_name,ndc_code,'
      || 'drug_tier,days_supply,quantity_dispensed,prescriber_npi,pharmacy_id,dispensing_date,'
      || 'claim_submission_date,paid_amount,copay_amount,plan_paid_amount,formulary_status,'
      || 'prior_auth_flag,claim_status,rejection_code,data_quality_flag'
