WITH plies AS (
    SELECT game_id, move_num, count(*) AS stored, count(DISTINCT [move]) AS tokens FROM loaded_moves GROUP BY ALL
),
games AS (
    SELECT game_id, coalesce(sum(stored), 0)::BIGINT AS n_rows, max(move_num) AS last_ply,
           greatest(max(move_num), 0) - count(*) FILTER (move_num > 0) AS missing_plies,
           coalesce(sum(stored - 1), 0)::BIGINT AS extra_rows, count(*) FILTER (tokens > 1) AS conflicting_plies
    FROM plies FULL JOIN $distinct_games USING (game_id)
    GROUP BY game_id
)
SELECT * FROM games WHERE n_rows = 0 OR missing_plies > 0 OR extra_rows > 0
