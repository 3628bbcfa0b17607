WITH games AS MATERIALIZED (SELECT src_row, plies FROM $game_plies WHERE len(plies) > 0),
starts AS (
    SELECT src_row, depth, min(src_row) OVER (PARTITION BY array_to_string(plies[1:depth], ' ')) AS earliest
    FROM (SELECT *, unnest(range(1, len(plies) + 1)) AS depth FROM games)
),
known AS (
    SELECT src_row, max(depth) AS depth, arg_max(earliest, depth) AS first_src_row
    FROM starts
    WHERE earliest < src_row
    GROUP BY src_row
)
SELECT src_row, coalesce(depth, 0)::INT AS known_plies, first_src_row, plies[known_plies + 1] AS novelty
FROM games LEFT JOIN known USING (src_row)
