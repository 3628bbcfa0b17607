WITH plies AS MATERIALIZED $annotated_moves,
losses AS (
    SELECT (floor(if(p.move_num % 2 = 1, white_elo, black_elo) / 200) * 200)::INT AS rating_band,
           if(p.move LIKE 'O-O%', 1, coalesce(list_position(['K', 'Q', 'R', 'B', 'N'], p.move[1]), 6))::TINYINT
               AS piece_name,
           greatest(0, (earlier.eval_cp::BIGINT - p.eval_cp) * if(p.move_num % 2 = 1, 1, -1)) AS loss
    FROM plies AS p
    JOIN plies AS earlier ON earlier.src_row = p.src_row AND earlier.move_num = p.move_num - 1
    JOIN raw_games AS g ON g.src_row = p.src_row
    WHERE p.eval_cp IS NOT NULL AND earlier.eval_cp IS NOT NULL
)
SELECT rating_band, piece_name, count(*) AS moves, count(*) FILTER (loss >= 300) AS blunders, avg(loss) AS mean_loss
FROM losses
GROUP BY ALL
