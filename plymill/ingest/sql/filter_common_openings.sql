SELECT src_row, event, result, utcdate, opening, termination, an
FROM $screened_games
WHERE reason IS NULL OR reason = 'too_long'
