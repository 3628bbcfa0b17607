SELECT src_row, opening, result FROM $screened_games WHERE reason IS NULL
