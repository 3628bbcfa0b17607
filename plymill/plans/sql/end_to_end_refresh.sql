WITH loaded_games AS $etl_games, loaded_moves AS $etl_moves SELECT * FROM $win_with_fewer_captures
