WITH plies AS MATERIALIZED (
    SELECT src_row, len(plies) AS size, unnest(plies) AS ply, generate_subscripts(plies, 1) AS place
    FROM $game_plies
    WHERE len(plies) >= 30
)
SELECT a.src_row AS src_row_a, b.src_row AS src_row_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM plies AS a JOIN plies AS b USING (place, ply)
WHERE a.src_row < b.src_row AND 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
GROUP BY a.src_row, b.src_row, a.size, b.size
HAVING 9 * count(*) >= 4 * (a.size + b.size)
