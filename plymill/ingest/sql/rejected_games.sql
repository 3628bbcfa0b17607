SELECT src_row, reason, opening, length(an)::INT AS an_length FROM $screened_games WHERE reason IS NOT NULL
