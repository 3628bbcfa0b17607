WITH RECURSIVE tree AS MATERIALIZED $opening_tree,
levels (line, depth, move, games, value, best_move) AS (
    SELECT line, depth, move, games, (white_wins + draws / 2) / games, NULL::VARCHAR
    FROM tree
    WHERE depth = (SELECT max(depth) FROM tree)
    UNION ALL
    SELECT t.line, t.depth, t.move, t.games, coalesce(c.value, (t.white_wins + t.draws / 2) / t.games), c.move
    FROM tree AS t
    JOIN (SELECT DISTINCT depth - 1 AS depth FROM levels) AS above ON above.depth = t.depth
    LEFT JOIN levels AS c ON left(c.line, -length(c.move) - 1) = t.line
    QUALIFY row_number() OVER (
        PARTITION BY t.line ORDER BY if(t.depth % 2 = 0, -c.value, c.value), c.games DESC, c.move
    ) = 1
)
SELECT line, depth, value, best_move FROM levels
