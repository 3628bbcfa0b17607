WITH contexts AS MATERIALIZED (
    SELECT src_row, place, plies[place] AS ply, size,
           place % 2 || ' ' || coalesce(array_to_string(plies[place - size:place - 1], ' '), '') AS context
    FROM (
        SELECT *, unnest(range(least(place, 3))) AS size
        FROM (SELECT src_row, plies, generate_subscripts(plies, 1) AS place FROM $game_plies)
    )
),
replies AS (
    SELECT DISTINCT ON (context) context, ply AS reply
    FROM (SELECT context, ply, count(*) AS seen FROM contexts WHERE src_row % 5 != 0 GROUP BY ALL)
    ORDER BY context, seen DESC, ply
),
guesses AS (
    SELECT src_row, ply = arg_max(reply, size) AS hit
    FROM contexts LEFT JOIN replies USING (context)
    WHERE src_row % 5 = 0
    GROUP BY src_row, place, ply
)
SELECT src_row, count(*)::INT AS plies, (count(*) FILTER (hit))::INT AS hits FROM guesses GROUP BY src_row
