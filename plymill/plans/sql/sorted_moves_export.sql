SELECT row_number() OVER (ORDER BY game_id, move_num, move_id) - 1 AS row_no, move_id, game_id, move_num, move
FROM loaded_moves
