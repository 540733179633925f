-- An expression: the grade for the column error_rate_pct.
if(error_rate_pct <= 5, 'A', if(error_rate_pct <= 10, 'B', if(error_rate_pct <= 20, 'C', 'D')))
