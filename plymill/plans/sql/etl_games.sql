SELECT game_id, event, result, utcdate, opening, termination, tournament
FROM $assign_game_id JOIN $cast_games USING (src_row)
