SELECT game_id, game_length, move, piece_name
FROM loaded_games JOIN $lookup_move_at_ply USING (game_id)
WHERE result = if(game_length % 2 = 0, '0-1', '1-0')
