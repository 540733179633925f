SELECT * EXCLUDE (f) FROM (${parsed_lines})
