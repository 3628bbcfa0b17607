SELECT game_id, max(move_num) AS last_move,
       min(move_num) FILTER (position = 2) AS last_position_move,
       min(move_num) FILTER (move[-1] = '#') AS last_hashtag_move
FROM $staged_moves
GROUP BY game_id
HAVING last_position_move != last_move OR last_hashtag_move != last_move
