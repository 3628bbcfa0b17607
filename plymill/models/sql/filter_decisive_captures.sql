SELECT * FROM $join_games_moves WHERE capture AND result != '1/2-1/2'
