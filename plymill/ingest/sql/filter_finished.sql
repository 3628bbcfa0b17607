SELECT src_row, event, result, utcdate, opening, termination, an
FROM raw_games
WHERE result IS DISTINCT FROM '*' AND coalesce(termination, '') NOT IN ('Abandoned', 'Rules infraction')
