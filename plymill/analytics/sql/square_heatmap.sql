SELECT *, moves / sum(moves) OVER (PARTITION BY piece_name, player) AS share
FROM (
    SELECT piece_name, player, regexp_extract_all(move, '[a-h][1-8]')[-1] AS square,
           count(*) AS moves, count(*) FILTER (capture) AS captures
    FROM $distinct_plies
    GROUP BY ALL
)
WHERE square IS NOT NULL
