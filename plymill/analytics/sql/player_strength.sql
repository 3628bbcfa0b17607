WITH RECURSIVE sides AS MATERIALIZED (
    SELECT unnest([white, black]) AS player_name, unnest([black, white]) AS opponent, unnest([won, 1 - won]) AS scored
    FROM (SELECT *, (list_position(['0-1', '1/2-1/2', '1-0'], result) - 1) / 2 AS won FROM raw_games)
    WHERE won IS NOT NULL AND white != black
),
strengths (iteration, player_name, games, points, strength) AS (
    SELECT 0, player_name, count(*), sum(scored), 1::DOUBLE FROM sides GROUP BY player_name
    UNION ALL
    SELECT s.iteration + 1, s.player_name, s.games, s.points,
           (s.points + 1) / (2 / (s.strength + 1) + sum(1 / (s.strength + o.strength)))
    FROM sides
    JOIN strengths AS s ON s.player_name = sides.player_name
    JOIN strengths AS o ON o.player_name = sides.opponent
    WHERE s.iteration < 20
    GROUP BY s.iteration, s.player_name, s.games, s.points, s.strength
)
SELECT * EXCLUDE (iteration) FROM strengths WHERE iteration = 20
