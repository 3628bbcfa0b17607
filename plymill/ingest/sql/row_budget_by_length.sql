WITH lengths AS (
    SELECT length(s.an)::INT AS an_length, count(*) AS games, sum(plies)::BIGINT AS moves
    FROM $screened_games AS s JOIN $clean_movetext USING (src_row)
    WHERE reason IS NULL OR reason = 'too_long'
    GROUP BY 1
)
SELECT *, (sum(games) OVER shorter)::BIGINT AS total_games, (sum(moves) OVER shorter)::BIGINT AS total_moves,
       sum(moves) OVER shorter <= 15000000 AS fits
FROM lengths
WINDOW shorter AS (ORDER BY an_length)
