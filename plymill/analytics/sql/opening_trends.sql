WITH daily AS (
    SELECT opening, utcdate, count(*) AS games
    FROM $distinct_games
    WHERE opening IS NOT NULL AND utcdate IS NOT NULL
    GROUP BY ALL
)
SELECT d.opening, d.utcdate, d.games, d.games / sum(w.games) FILTER (w.utcdate = d.utcdate) AS day_share,
       (sum(w.games) FILTER (w.opening = d.opening))::BIGINT AS week_games, week_games / sum(w.games) AS week_share
FROM daily AS d JOIN daily AS w ON w.utcdate BETWEEN d.utcdate - 6 AND d.utcdate
GROUP BY d.opening, d.utcdate, d.games
