WITH tested AS $win_with_fewer_captures,
pairs AS (
    SELECT count(DISTINCT game_id) FILTER (copies > 1) AS "unique:game_id",
           count(*) - count(COLUMNS('^(game_id|.*move_num|.*player|.*castling)')) AS "not_null:\1",
           count(DISTINCT nullif(nullif(COLUMNS('^(.*player|.*castling)'), 1), 2)) AS "accepted_values:\1"
    FROM (SELECT *, count(*) OVER (PARTITION BY game_id) AS copies FROM $mirror_castling)
),
last_moves AS (
    SELECT count(DISTINCT game_id) FILTER (copies > 1) AS "unique:game_id",
           count(*) - count(COLUMNS('^(game_id|game_length|move|piece_name)')) AS "not_null:\1",
           count(DISTINCT piece_name) FILTER (piece_name NOT BETWEEN 1 AND 6) AS "accepted_values:piece_name",
           abs(count(*) - (SELECT count(*) FROM loaded_games)) AS equal_rowcount
    FROM (SELECT *, count(*) OVER (PARTITION BY game_id) AS copies FROM $winning_last_move)
)
SELECT *, if(failures = 0, 'pass', severity) AS status
FROM (
    SELECT 'win_with_fewer_captures' AS model, * FROM $game_column_failures
    UNION ALL
    SELECT 'mirror_castling', check_name, 'error', failures
    FROM pairs UNPIVOT (failures FOR check_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'winning_last_move', check_name, 'error', failures
    FROM last_moves UNPIVOT (failures FOR check_name IN (COLUMNS(*)))
)
