SELECT opening, count(*) AS games, count(*) FILTER (result = '1-0') AS white_wins,
       count(*) FILTER (result = '1/2-1/2') AS draws, count(*) FILTER (result = '0-1') AS black_wins
FROM $merge_game_fixes
GROUP BY opening
