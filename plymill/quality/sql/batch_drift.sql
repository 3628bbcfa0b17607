WITH stored AS MATERIALIZED $distinct_games,
batch AS MATERIALIZED $etl_games,
counts AS (
    SELECT column_name, count(*) FILTER (NOT is_new) AS earlier, count(*) FILTER (is_new) AS later
    FROM (
        SELECT is_new, unnest(['event', 'result', 'opening', 'termination', 'tournament']) AS column_name,
               unnest([event, result, opening, termination, tournament::VARCHAR]) AS cell
        FROM (SELECT false AS is_new, * FROM stored UNION ALL SELECT true, * FROM batch)
    )
    GROUP BY column_name, cell
)
SELECT column_name,
       sum(abs(later / (SELECT count(*) FROM batch) - earlier / (SELECT count(*) FROM stored))) / 2 AS distance,
       count(*) FILTER (earlier = 0) AS new_values, sum(if(earlier = 0, later, 0))::BIGINT AS new_games
FROM counts
GROUP BY column_name
HAVING sum(earlier) > 0 AND sum(later) > 0
