SELECT *, moves / sum(moves) OVER (PARTITION BY event, move_num) AS share
FROM (
    SELECT event, move_num, piece_name, count(*) AS moves, count(*) FILTER (capture) AS captures
    FROM $distinct_plies JOIN $distinct_games USING (game_id)
    GROUP BY ALL
)
