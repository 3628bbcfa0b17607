SELECT src_row, event FROM $cast_games
