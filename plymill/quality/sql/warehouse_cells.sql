-- Every value of both warehouse tables as text, one row per cell.
SELECT 'loaded_games' AS table_name, *
FROM (SELECT game_id AS row_id, COLUMNS(*)::VARCHAR FROM $staged_games)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'loaded_moves', *
FROM (SELECT move_id AS row_id, COLUMNS(*)::VARCHAR FROM $table_scan)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
