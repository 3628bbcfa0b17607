SELECT * FROM $join_game_length WHERE result = if(game_length % 2 = 0, '0-1', '1-0')
