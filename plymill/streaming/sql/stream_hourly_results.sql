SELECT CASE WHEN is_valid THEN day END AS utcdate, CASE WHEN is_valid THEN utctime[1:2]::INT END AS hour,
       count(*) AS games, count(*) FILTER (result = '1-0') AS white_wins, count(*) FILTER (result = '1/2-1/2') AS draws,
       count(*) FILTER (result = '0-1') AS black_wins, count(*) FILTER (termination = 'Time forfeit') AS time_forfeits
FROM (
    SELECT g.utcdate AS day, utctime, g.result, g.termination,
           day IS NOT NULL AND regexp_full_match(utctime, '([01][0-9]|2[0-3])(:[0-5][0-9]){2}') AS is_valid
    FROM $cast_games AS g JOIN raw_games USING (src_row)
)
GROUP BY 1, 2
