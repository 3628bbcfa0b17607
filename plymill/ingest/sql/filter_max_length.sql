SELECT src_row, event, result, utcdate, opening, termination, an FROM raw_games WHERE length(an) <= 540
