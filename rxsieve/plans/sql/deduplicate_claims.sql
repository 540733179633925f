SELECT * EXCLUDE (occurrence_number) FROM (${numbered_within_fill}) WHERE occurrence_number = 1
