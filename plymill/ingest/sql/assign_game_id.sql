SELECT src_row, row_number() OVER (ORDER BY src_row) - 1 AS game_id FROM $screened_games WHERE reason IS NULL
