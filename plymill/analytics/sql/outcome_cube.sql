SELECT grouping(event, tournament, termination)::INT AS rolled_up, event, tournament, termination, count(*) AS games,
       count(*) FILTER (result = '1-0') AS white_wins, count(*) FILTER (result = '1/2-1/2') AS draws,
       count(*) FILTER (result = '0-1') AS black_wins, avg(game_length) AS mean_length
FROM $distinct_games LEFT JOIN $game_length USING (game_id)
GROUP BY CUBE (event, tournament, termination)
HAVING games > 0
