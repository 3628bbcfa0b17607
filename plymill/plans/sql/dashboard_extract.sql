WITH RECURSIVE wide AS MATERIALIZED (
    SELECT DISTINCT ON (game_id, move_num) * FROM $join_games_moves ORDER BY game_id, move_num, move_id
),
games AS MATERIALIZED (
    SELECT game_id, sum(count(*)) OVER (ORDER BY game_id) AS high, high - count(*) AS low FROM wide GROUP BY game_id
),
extracts (extract_no, low) AS (
    SELECT 0, 0::HUGEINT
    UNION ALL
    SELECT extract_no + 1, min(g.low)
    FROM extracts AS e JOIN games AS g ON g.low > e.low AND g.high > e.low + 15000000
    GROUP BY extract_no
)
SELECT wide.*, extract_no
FROM wide JOIN games AS g USING (game_id) ASOF JOIN extracts AS e ON g.low >= e.low
