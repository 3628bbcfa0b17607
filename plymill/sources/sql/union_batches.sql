SELECT event, result, utcdate, opening, termination, an FROM raw_games
UNION ALL
SELECT event, result, utcdate, opening, termination, an FROM $csv_scan
