SELECT * EXCLUDE (is_error) FROM (${report_model})
