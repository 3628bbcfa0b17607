SELECT game_id, rule, max_allowed
FROM (
    SELECT game_id, move_num,
           unnest(['white_captures', 'black_captures', 'captures', 'castlings', 'promotions', 'checkmates']) AS rule,
           unnest([
               capture AND player = 1, capture AND player = 2, capture, castling != 0, pawn_promotion != 0, position = 2
           ]) AS counts,
           unnest([15, 15, 30, 2, 16, 1]) AS max_allowed
    FROM $staged_moves
)
WHERE counts
GROUP BY game_id, rule, max_allowed
HAVING count(DISTINCT move_num) > max_allowed
