SELECT *, white_captures - black_captures AS captures_diff
FROM (
    SELECT game_id, event, result, opening, termination, tournament, max(move_num) AS game_length,
           count(*) FILTER (player = 1) AS white_captures, count(*) FILTER (player = 2) AS black_captures
    FROM $filter_decisive_captures
    GROUP BY ALL
)
