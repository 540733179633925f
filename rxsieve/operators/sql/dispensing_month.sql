date_trunc('month', dispensing_date)::DATE
