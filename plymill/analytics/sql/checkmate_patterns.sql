WITH mates AS (
    SELECT event, move, count(*) AS games, avg(move_num) AS mean_length
    FROM $distinct_plies JOIN $join_game_length USING (game_id)
    WHERE move_num = game_length AND ends_with(move, '#')
    GROUP BY ALL
)
SELECT event, (row_number() OVER (PARTITION BY event ORDER BY games DESC, move))::INT AS rank, move, games,
       games / sum(games) OVER (PARTITION BY event) AS share, mean_length
FROM mates
QUALIFY rank <= 20
