SELECT * FROM $etl_games
