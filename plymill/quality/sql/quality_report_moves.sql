WITH declared AS (
    SELECT unnest(
        ['not_null:' || c FOR c IN [
            'move_id', 'game_id', 'move_num', 'player', 'move',
            'castling', 'piece_name', 'capture', 'pawn_promotion', 'position'
        ]]
        || ['accepted_values:' || c FOR c IN ['player', 'castling', 'piece_name', 'pawn_promotion', 'position']]
        || [
            'unique:move_id', 'row_limit:move_id', 'relationships:game_id', 'white_moves_first', 'only_king_castles',
            'knight_or_pawn_first', 'castling_never_captures', 'only_pawn_promotes', 'king_gives_no_check',
            'captures_per_player', 'captures_per_game', 'castlings_per_game', 'promotions_per_game', 'one_checkmate',
            'checkmate_is_last'
        ]
    ) AS check_name
),
staged AS MATERIALIZED $staged_moves,
found (failed) AS (
    SELECT * FROM (
        -- The two listings read the stored moves, but the report tests the staged ones.
        WITH loaded_moves AS (SELECT * FROM staged)
        SELECT 'not_null:' || column_name FROM $check_not_null WHERE table_name = 'loaded_moves'
        UNION ALL SELECT 'accepted_values:' || column_name FROM $check_accepted_values
    )
    UNION ALL SELECT 'unique:move_id' FROM $check_unique WHERE table_name = 'loaded_moves'
    UNION ALL SELECT 'row_limit:move_id' FROM loaded_moves HAVING count(*) > 15000000
    UNION ALL SELECT 'relationships:game_id' FROM $check_relationships
    UNION ALL SELECT rule FROM $check_conditional_values
    UNION ALL SELECT rule FROM $check_game_limits
    UNION ALL SELECT 'checkmate_is_last' FROM $check_checkmate_is_last
)
SELECT check_name, if(check_name = 'king_gives_no_check', 'warn', 'error') AS severity,
       count(failed) AS failures, if(failures = 0, 'pass', severity) AS status
FROM declared LEFT JOIN found ON failed = check_name
GROUP BY check_name
