SELECT DISTINCT * EXCLUDE (src_row) FROM raw_games
