WITH starts AS (
    SELECT DISTINCT opening, list_sort(plies[1:8:2]) || list_sort(plies[2:8:2]) AS start
    FROM $game_plies
    WHERE opening IS NOT NULL AND len(plies) >= 8
),
links AS MATERIALIZED (
    SELECT DISTINCT one.opening AS a, other.opening AS b FROM starts AS one JOIN starts AS other USING (start)
)
SELECT node AS opening, label AS group_name, size AS group_size FROM $least_connected_nodes
