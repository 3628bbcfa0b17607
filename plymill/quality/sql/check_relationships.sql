SELECT move_id, game_id, move_num FROM loaded_moves ANTI JOIN loaded_games USING (game_id)
