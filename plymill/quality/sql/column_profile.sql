WITH counts AS (
    SELECT 'raw_games' AS table_name, *
    FROM (SELECT {'type': typeof(first(COLUMNS(*))), 'filled': count(COLUMNS(*)), 'total': count(*)} FROM raw_games)
    UNPIVOT (found FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'loaded_games', *
    FROM (SELECT {'type': typeof(first(COLUMNS(*))), 'filled': count(COLUMNS(*)), 'total': count(*)} FROM loaded_games)
    UNPIVOT (found FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'loaded_moves', *
    FROM (SELECT {'type': typeof(first(COLUMNS(*))), 'filled': count(COLUMNS(*)), 'total': count(*)} FROM loaded_moves)
    UNPIVOT (found FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
       CASE found.type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(found.type) END AS data_type,
       found.filled AS non_null_count, found.total - found.filled AS null_count
FROM counts
