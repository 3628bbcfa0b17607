WITH games AS MATERIALIZED $distinct_games,
moves AS MATERIALIZED (SELECT DISTINCT ON (game_id, move_num) * FROM loaded_moves ORDER BY game_id, move_num, move_id),
named AS (
    WITH loaded_games AS (SELECT * FROM games), loaded_moves AS (SELECT * FROM moves)
    SELECT game_id, model || '.' || check_name AS reason FROM $quality_failures WHERE severity = 'error'
    UNION
    SELECT game_id, 'ply_sequence' FROM $check_ply_sequence
)
SELECT game_id, reasons IS NULL AS published, reasons, coalesce(move_rows, 0) AS move_rows
FROM (SELECT game_id FROM games)
FULL JOIN (SELECT game_id, count(*) AS move_rows FROM moves GROUP BY game_id) USING (game_id)
LEFT JOIN (SELECT game_id, string_agg(reason, ',' ORDER BY reason) AS reasons FROM named GROUP BY game_id)
    USING (game_id)
