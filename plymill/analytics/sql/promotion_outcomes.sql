SELECT player, pawn_promotion, count(*) AS promotions, avg(move_num) AS mean_ply, count(DISTINCT game_id) AS games,
       count(DISTINCT game_id) FILTER (result = if(player = 1, '1-0', '0-1')) AS wins
FROM $distinct_plies JOIN $distinct_games USING (game_id)
WHERE pawn_promotion BETWEEN 2 AND 5 AND player IN (1, 2)
GROUP BY player, pawn_promotion
