-- An expression: the colour for the column error_rate.
if(error_rate <= 0.05, 'green', if(error_rate <= 0.10, 'yellow', 'red'))
