WITH tested AS $staged_games
SELECT *, if(failures = 0, 'pass', severity) AS status
FROM (
    SELECT * FROM $game_column_failures
    UNION ALL SELECT 'row_limit:game_id', 'error', (count(*) > 15000000)::BIGINT FROM tested
)
