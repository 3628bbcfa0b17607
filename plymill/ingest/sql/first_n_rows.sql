SELECT src_row, row_number() OVER (ORDER BY src_row) - 1 AS row_no, event, result, utcdate, opening, termination, an
FROM raw_games
QUALIFY row_no < 800000
