SELECT DISTINCT * FROM $winning_last_move
