SELECT * REPLACE (
    if(m.move[1] = 'K', regexp_replace(m.move, '[+#]', '', 'g'), m.move) AS move,
    if(regexp_full_match(m.move, '(?s)K.*[+#]'), 0, m.position)::TINYINT AS position
)
FROM $table_scan AS m
