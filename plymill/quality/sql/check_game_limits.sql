SELECT rule, game_id, CASE WHEN rule = 'captures_per_player' THEN player END AS player, count(*) AS n_rows
FROM (
    SELECT game_id, player,
           unnest([
               'captures_per_player', 'captures_per_game', 'castlings_per_game', 'promotions_per_game', 'one_checkmate'
           ]) AS rule,
           unnest([capture, capture, castling != 0, pawn_promotion != 0, position = 2]) AS counts,
           unnest([15, 30, 2, 16, 1]) AS allowed
    FROM $staged_moves
)
WHERE counts
GROUP BY 1, 2, 3, allowed
HAVING n_rows > allowed
