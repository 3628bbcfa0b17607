WITH entries AS (
    SELECT *, false AS withdrawn FROM $distinct_games
    UNION ALL BY NAME
    (SELECT DISTINCT ON (game_id, fixed_at) * FROM game_fixes ORDER BY game_id, fixed_at, fix_id DESC)
),
states AS (
    SELECT *, CASE WHEN NOT withdrawn THEN (event, result, utcdate, opening, termination, tournament) END AS state
    FROM entries
),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY game_id ORDER BY fixed_at NULLS FIRST)
)
SELECT game_id, (count(state) OVER in_time)::INT AS version, event, result, utcdate, opening, termination, tournament,
       fixed_at AS valid_from, lead(fixed_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY game_id ORDER BY fixed_at NULLS FIRST)
QUALIFY NOT withdrawn
