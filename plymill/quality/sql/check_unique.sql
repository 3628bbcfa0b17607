SELECT table_name, key_value, count(*) AS n_rows
FROM (
    SELECT 'loaded_games' AS table_name, game_id AS key_value FROM loaded_games
    UNION ALL SELECT 'loaded_moves', move_id FROM loaded_moves
)
GROUP BY ALL
HAVING n_rows > 1
