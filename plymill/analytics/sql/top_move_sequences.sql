SELECT opening, (row_number() OVER (PARTITION BY opening ORDER BY games DESC, sequence))::INT AS rank, sequence, games
FROM (SELECT opening, sequence, count(DISTINCT src_row) AS games FROM $move_sequences GROUP BY ALL)
WHERE opening IS NOT NULL
QUALIFY rank <= 10
