WITH raw_games AS MATERIALIZED $csv_scan_chunked
SELECT g.*, count(*) AS plies, min(move_id) AS first_move_id, count(*) FILTER (capture) AS captures
FROM $etl_games AS g JOIN $etl_moves USING (game_id)
GROUP BY ALL
