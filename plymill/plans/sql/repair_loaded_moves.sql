WITH kept AS MATERIALIZED $distinct_plies,
tokens AS (SELECT move_id, coalesce(move, '') AS move FROM kept),
compared AS (
    SELECT move_id,
           unnest(['player', 'castling', 'piece_name', 'capture', 'pawn_promotion', 'position']) AS column_name,
           game_id,
           unnest([k.player, k.castling, k.piece_name, k.capture::TINYINT, k.pawn_promotion, k.position])
               AS old_value,
           unnest([
               if(move_num % 2 = 0, 2, 1)::TINYINT,
               t.castling, t.piece_name, t.capture::TINYINT, t.pawn_promotion, t.position
           ]) AS new_value
    FROM kept AS k JOIN $token_codes AS t USING (move_id)
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
