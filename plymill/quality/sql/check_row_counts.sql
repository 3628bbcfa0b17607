SELECT *, if(check_name = 'equal_rowcount', actual = target, actual <= target) AS passed
FROM (
    SELECT 'games_row_limit' AS check_name, count(*) AS actual, 15000000::BIGINT AS target FROM loaded_games
    UNION ALL SELECT 'moves_row_limit', count(*), 15000000 FROM loaded_moves
    UNION ALL SELECT 'equal_rowcount', count(*), (SELECT count(*) FROM loaded_games) FROM $winning_last_move
)
