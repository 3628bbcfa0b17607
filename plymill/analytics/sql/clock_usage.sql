WITH plies AS MATERIALIZED (SELECT * FROM $annotated_moves WHERE clock_seconds IS NOT NULL),
games AS MATERIALIZED (
    SELECT src_row, time_control, try_cast(string_split(time_control, '+') AS BIGINT[]) AS control
    FROM raw_games
    WHERE regexp_full_match(time_control, '[0-9]{1,9}\+[0-9]{1,9}')
)
SELECT time_control, (p.move_num - 1) // 20 * 20 + 1 AS first_ply, count(*) AS moves,
       avg(earlier.clock_seconds - p.clock_seconds + control[2]) AS mean_seconds,
       count(*) FILTER (p.clock_seconds < control[1] / 10) AS short_of_time
FROM plies AS p
JOIN plies AS earlier ON earlier.src_row = p.src_row AND earlier.move_num = p.move_num - 2
JOIN games AS g ON g.src_row = p.src_row
GROUP BY 1, 2
