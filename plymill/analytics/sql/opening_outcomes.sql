SELECT ['opening', 'family', NULL, 'all'][grouping(family, opening) + 1] AS level, family, opening, count(*) AS games,
       count(*) FILTER (result = '1-0') AS white_wins, count(*) FILTER (result = '1/2-1/2') AS draws,
       count(*) FILTER (result = '0-1') AS black_wins, (white_wins + draws / 2) / games AS white_score
FROM (SELECT split_part(opening, ':', 1) AS family, opening, result FROM raw_games)
WHERE opening IS NOT NULL AND result IN ('1-0', '1/2-1/2', '0-1')
GROUP BY ROLLUP (family, opening)
HAVING games > 0
