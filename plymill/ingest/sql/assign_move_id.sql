SELECT move_id, game_id, move_num FROM $etl_moves
