SELECT game_id, max(move_num) AS game_length FROM loaded_moves GROUP BY game_id
