SELECT event, piece_name, player, count(DISTINCT move_id) AS moves, count(DISTINCT move_id) FILTER (capture) AS captures
FROM loaded_moves LEFT JOIN $distinct_games USING (game_id)
GROUP BY ALL
