SELECT opening, games, first(opening) OVER alike AS usual_spelling, first(games) OVER alike AS usual_games
FROM (SELECT opening, count(*) AS games FROM raw_games GROUP BY opening)
WINDOW alike AS (PARTITION BY lower(strip_accents(trim(opening, ' '))) ORDER BY games DESC, opening)
QUALIFY opening != usual_spelling
