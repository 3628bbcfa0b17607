SELECT * FROM $staged_moves JOIN $distinct_games USING (game_id)
