SELECT * FROM $winning_last_move
