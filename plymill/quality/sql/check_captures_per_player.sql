SELECT game_id, player, n_rows FROM $check_game_limits WHERE rule = 'captures_per_player'
