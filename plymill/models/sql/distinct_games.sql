SELECT DISTINCT * FROM $staged_games
