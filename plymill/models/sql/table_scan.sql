SELECT move_id, game_id, move_num, player, move, castling, piece_name, capture, pawn_promotion, position
FROM loaded_moves
