SELECT piece_name, player, count(*) AS moves, count(*) FILTER (capture) AS captures FROM loaded_moves GROUP BY ALL
