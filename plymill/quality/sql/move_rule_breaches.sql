-- Every staged move and rule of play that it breaks.
SELECT game_id, move_id, rule, bad_value
FROM (
    SELECT game_id, move_id,
           CASE WHEN move_num = 1 AND player != 1 THEN player::VARCHAR END AS white_moves_first,
           CASE WHEN piece_name != 1 AND castling != 0 THEN castling::VARCHAR END AS only_king_castles,
           CASE WHEN move_num = 1 AND piece_name NOT IN (5, 6) THEN piece_name::VARCHAR END AS knight_or_pawn_first,
           CASE WHEN castling != 0 AND capture THEN 'true' END AS castling_never_captures,
           CASE WHEN piece_name != 6 AND pawn_promotion != 0 THEN pawn_promotion::VARCHAR END AS only_pawn_promotes,
           CASE WHEN piece_name = 1 AND castling = 0 AND position != 0 THEN position::VARCHAR END
               AS king_gives_no_check
    FROM $staged_moves
)
UNPIVOT (bad_value FOR rule IN (COLUMNS(* EXCLUDE (game_id, move_id))))
