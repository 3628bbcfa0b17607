WITH objects (layer, name, kind) AS (
    VALUES ('marts', 'loaded_games', 'table'), ('marts', 'loaded_moves', 'table'), ('seeds', 'piece_costs', 'table'),
           ('staging', 'staged_games', 'view'), ('staging', 'staged_moves', 'view'),
           ('staging', 'winning_last_move', 'view'), ('staging', 'mirror_castling', 'view'),
           ('staging', 'win_with_fewer_captures', 'view')
),
contents (name, id) AS (
    SELECT unnest(['loaded_games', 'staged_games']), game_id FROM loaded_games
    UNION ALL SELECT unnest(['loaded_moves', 'staged_moves']), game_id FROM loaded_moves
    UNION ALL SELECT 'piece_costs', piece_id FROM piece_costs
    UNION ALL SELECT 'winning_last_move', game_id FROM $winning_last_move
    UNION ALL SELECT 'mirror_castling', game_id FROM $mirror_castling
    UNION ALL SELECT 'win_with_fewer_captures', game_id FROM $win_with_fewer_captures
)
SELECT layer, name, kind, count(id) AS row_count, CASE WHEN layer != 'seeds' THEN count(DISTINCT id) END AS game_count
FROM objects LEFT JOIN contents USING (name)
GROUP BY layer, name, kind
