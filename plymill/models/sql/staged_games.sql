SELECT game_id, event, result, utcdate, opening, termination, tournament FROM loaded_games
