WITH shifts AS (
    SELECT coalesce(max(game_id) + 1, 0) AS games, coalesce(max(move_id) + 1, 0) AS moves
    FROM (SELECT game_id, move_id FROM loaded_moves UNION ALL SELECT game_id, NULL FROM loaded_games)
)
SELECT game_id + (SELECT games FROM shifts) AS game_id, src_row,
       min(move_id) + (SELECT moves FROM shifts) AS first_move_id,
       max(move_id) + (SELECT moves FROM shifts) AS last_move_id
FROM $assign_game_id AS ids JOIN $etl_moves USING (game_id)
GROUP BY ids.game_id, src_row
