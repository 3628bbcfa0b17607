SELECT 'loaded_games' AS table_name, count(*) AS n_rows FROM loaded_games HAVING n_rows > 15000000
UNION ALL
SELECT 'loaded_moves', count(*) AS n_rows FROM loaded_moves HAVING n_rows > 15000000
