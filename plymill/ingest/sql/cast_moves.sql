SELECT game_id, move_num, player, move FROM $etl_moves
