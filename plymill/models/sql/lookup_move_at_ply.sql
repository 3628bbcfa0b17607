SELECT DISTINCT ON (game_id) game_id, move_num AS game_length, move, piece_name
FROM $staged_moves
ORDER BY game_id, move_num DESC, move_id
