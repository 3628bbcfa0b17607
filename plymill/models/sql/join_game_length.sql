SELECT * FROM $distinct_games JOIN $game_length USING (game_id)
