WITH latest AS (
    SELECT DISTINCT ON (game_id) * FROM game_fixes ORDER BY game_id, fixed_at DESC, fix_id DESC
),
merged AS (
    SELECT *, 'kept' AS action FROM $distinct_games ANTI JOIN latest USING (game_id)
    UNION ALL
    SELECT game_id, event, result, utcdate, opening, termination, tournament,
           if(game_id IN (SELECT game_id FROM loaded_games), 'updated', 'inserted')
    FROM latest
    WHERE NOT withdrawn
)
SELECT merged.*, count(move_id) AS move_rows FROM merged LEFT JOIN loaded_moves USING (game_id) GROUP BY ALL
