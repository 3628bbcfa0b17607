SELECT DISTINCT ON (game_id, move_num) * FROM loaded_moves ORDER BY game_id, move_num, move_id
