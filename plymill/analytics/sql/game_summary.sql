SELECT game_id, result, max(move_num) AS game_length, last(move ORDER BY move_num) AS last_move,
       count(*) FILTER (capture AND player = 1) AS white_captures,
       count(*) FILTER (capture AND player = 2) AS black_captures,
       min(move_num) FILTER (capture) AS first_capture,
       coalesce(arg_min(castling, move_num) FILTER (castling IN (1, 2) AND player = 1), 0) AS white_castling,
       coalesce(arg_min(castling, move_num) FILTER (castling IN (1, 2) AND player = 2), 0) AS black_castling,
       count(*) FILTER (position IN (1, 2)) AS checks,
       count(*) FILTER (pawn_promotion BETWEEN 2 AND 5) AS promotions
FROM $distinct_games LEFT JOIN $distinct_plies USING (game_id)
GROUP BY game_id, result
