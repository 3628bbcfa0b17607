SELECT array_to_string(plies[1:depth], ' ') AS line, depth::INT AS depth, plies[depth] AS move, count(*) AS games,
       count(*) FILTER (result = '1-0') AS white_wins, count(*) FILTER (result = '1/2-1/2') AS draws,
       count(*) FILTER (result = '0-1') AS black_wins
FROM (SELECT result, plies, unnest(range(1, least(len(plies), 20) + 1)) AS depth FROM $game_plies)
WHERE result IN ('1-0', '1/2-1/2', '0-1')
GROUP BY 1, 2, 3
HAVING games >= 5
