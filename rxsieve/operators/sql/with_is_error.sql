SELECT *, ${is_flagged}::INTEGER AS is_error FROM claims
