SELECT opening, count(*) AS raw_count, count(*) FILTER (early_reason IS NULL) AS eligible_count,
       800000 * eligible_count >= 1500 * (SELECT count(*) FROM raw_games) AS kept
FROM $screened_games
WHERE opening IS NOT NULL
GROUP BY opening
