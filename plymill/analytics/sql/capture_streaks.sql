SELECT game_id, min(move_num) AS first_ply, count(*)::INT AS plies,
       string_agg(coalesce(move, '--'), ' ' ORDER BY move_num) AS moves
FROM (
    SELECT *, move_num - row_number() OVER (PARTITION BY game_id ORDER BY move_num) AS run
    FROM $distinct_plies
    WHERE capture
)
GROUP BY game_id, run
HAVING plies >= 2
