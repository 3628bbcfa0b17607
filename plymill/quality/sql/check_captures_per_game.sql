SELECT game_id, n_rows FROM $check_game_limits WHERE rule = 'captures_per_game'
