SELECT src_row, first(src_row) OVER copies AS first_src_row, row_number() OVER copies AS copy_no
FROM raw_games
WINDOW copies AS (
    PARTITION BY event, white, black, result, utcdate, utctime, white_elo, black_elo, eco, opening, time_control,
                 termination, an
    ORDER BY src_row
)
QUALIFY copy_no > 1
