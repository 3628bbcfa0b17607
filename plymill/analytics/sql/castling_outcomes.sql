WITH gaps AS (
    SELECT game_id, abs(min(move_num::INT) FILTER (player = 1) - min(move_num) FILTER (player = 2)) AS gap
    FROM $distinct_plies
    WHERE castling IN (1, 2)
    GROUP BY game_id
)
SELECT white_castling, black_castling, coalesce(gap = 1, false) AS back_to_back, count(*) AS games,
       count(*) FILTER (result = '1-0') AS white_wins, count(*) FILTER (result = '1/2-1/2') AS draws,
       count(*) FILTER (result = '0-1') AS black_wins
FROM $game_summary LEFT JOIN gaps USING (game_id)
WHERE result IN ('1-0', '1/2-1/2', '0-1') AND game_length IS NOT NULL
GROUP BY 1, 2, 3
