SELECT src_row,
       CASE
           WHEN event IN (' Classical ', 'Classical ', ' Classical tournament ', ' Correspondence ') THEN 'Classical'
           WHEN event IN (' Blitz ', 'Blitz ', ' Blitz tournament ', 'Blitz tournament ') THEN 'Blitz'
           WHEN event IN (' Bullet ', 'Bullet ', ' Bullet tournament ') THEN 'Bullet'
       END AS event,
       result,
       CASE WHEN regexp_full_match(utcdate, '[0-9]{4}\.[0-9]{2}\.[0-9]{2}') AND utcdate >= '0001'
           THEN try_cast(replace(utcdate, '.', '-') AS DATE)
       END AS utcdate,
       opening, termination, contains(raw.event, 'tournament') AS tournament
FROM raw_games AS raw
