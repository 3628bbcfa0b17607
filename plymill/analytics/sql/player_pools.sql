WITH links AS MATERIALIZED (
    SELECT DISTINCT a, b
    FROM (SELECT unnest([white, white, black, black]) AS a, unnest([white, black, white, black]) AS b FROM raw_games)
    WHERE a IS NOT NULL AND b IS NOT NULL
)
SELECT node AS player_name, label AS pool_name, size AS pool_size FROM $least_connected_nodes
