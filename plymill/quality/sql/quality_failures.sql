WITH staged AS MATERIALIZED $staged_moves,
last_moves AS MATERIALIZED $winning_last_move,
-- Every row of every model with its values as text, and then every single value.
records AS (
    SELECT 'staged_games' AS model, game_id, NULL::BIGINT AS move_id, to_json(r) AS record FROM $staged_games AS r
    UNION ALL SELECT 'staged_moves', game_id, move_id, to_json(r) FROM staged AS r
    UNION ALL SELECT 'mirror_castling', game_id, NULL, to_json(r) FROM $mirror_castling AS r
    UNION ALL SELECT 'win_with_fewer_captures', game_id, NULL, to_json(r) FROM $win_with_fewer_captures AS r
    UNION ALL SELECT 'winning_last_move', game_id, NULL, to_json(r) FROM last_moves AS r
),
cells AS (
    SELECT * EXCLUDE (record), record ->> name AS value FROM (SELECT *, unnest(json_keys(record)) AS name FROM records)
),
breaches (model, check_name, game_id, move_id, bad_value) AS (
    SELECT model, 'not_null:' || name, game_id, move_id, value
    FROM cells
    WHERE value IS NULL AND CASE model
        WHEN 'staged_moves' THEN true
        WHEN 'winning_last_move' THEN true
        WHEN 'mirror_castling' THEN name NOT IN ('move', 'next_move')
        ELSE name IN ('game_id', 'event', 'result', 'opening', 'tournament')
    END
    UNION ALL
    SELECT model, 'accepted_values:' || name, game_id, move_id, value
    FROM cells
    WHERE NOT list_contains(CASE replace(name, 'next_', '')
        WHEN 'event' THEN ['Classical', 'Blitz', 'Bullet']
        WHEN 'result' THEN ['1-0', '0-1', '1/2-1/2']
        WHEN 'termination' THEN ['Normal', 'Time forfeit']
        WHEN 'player' THEN ['1', '2']
        WHEN 'castling' THEN if(model = 'mirror_castling', ['1', '2'], ['0', '1', '2'])
        WHEN 'piece_name' THEN ['1', '2', '3', '4', '5', '6']
        WHEN 'pawn_promotion' THEN ['0', '2', '3', '4', '5']
        WHEN 'position' THEN ['0', '1', '2']
    END, value)
    UNION ALL
    (
        SELECT model, 'unique:' || name, game_id, move_id, value
        FROM cells
        WHERE name = if(model = 'staged_moves', 'move_id', 'game_id')
        QUALIFY count(value) OVER (PARTITION BY model, value) > 1
    )
    UNION ALL
    SELECT 'staged_moves', 'relationships:game_id', game_id, move_id, game_id::VARCHAR FROM $check_relationships
    UNION ALL
    SELECT 'staged_moves', rule, game_id, move_id, bad_value FROM $move_rule_breaches
),
offenders AS (
    SELECT *, count(*) AS n_rows FROM breaches GROUP BY ALL
    UNION ALL SELECT 'staged_moves', rule, game_id, NULL, player::VARCHAR, n_rows FROM $check_game_limits
    UNION ALL SELECT 'staged_moves', 'checkmate_is_last', game_id, NULL, NULL, 1 FROM $check_checkmate_is_last
    UNION ALL
    SELECT 'staged_games', 'row_limit:game_id', NULL, NULL, NULL, count(*) FROM loaded_games HAVING count(*) > 15000000
    UNION ALL
    SELECT 'staged_moves', 'row_limit:move_id', NULL, NULL, NULL, count(*) FROM staged HAVING count(*) > 15000000
    UNION ALL
    SELECT 'winning_last_move', 'equal_rowcount', NULL, NULL, NULL, count(*)
    FROM last_moves
    HAVING count(*) != (SELECT count(*) FROM loaded_games)
)
SELECT model, check_name,
       if(regexp_matches(check_name, 'accepted_values:(event|result|termination)|king_gives'), 'warn', 'error')
           AS severity,
       game_id, move_id, bad_value, n_rows
FROM offenders
