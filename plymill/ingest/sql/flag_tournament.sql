SELECT src_row, tournament FROM $cast_games
