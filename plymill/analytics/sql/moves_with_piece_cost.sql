SELECT move_id, game_id, move_num, player, move, piece_name, capture, piece_cost
FROM $staged_moves LEFT JOIN piece_costs ON piece_id = piece_name
