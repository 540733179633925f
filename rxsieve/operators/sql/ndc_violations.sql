SELECT * FROM (${ndc_status}) WHERE ndc_validation_status != 'VALID'
