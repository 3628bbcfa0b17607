SELECT * EXCLUDE (move_id) FROM $next_move WHERE castling != 0 AND next_castling != 0
