-- Adds the five codes to a relation named tokens, which the enclosing statement provides.
SELECT *,
       CASE
           WHEN regexp_full_match(move, 'O-O[+#]?') THEN 1
           WHEN regexp_full_match(move, 'O-O-O[+#]?') THEN 2
           ELSE 0
       END::TINYINT AS castling,
       if(move LIKE 'O-O%', 1, coalesce(list_position(['K', 'Q', 'R', 'B', 'N'], move[1]), 6))::TINYINT
           AS piece_name,
       move LIKE '%x%' AS capture,
       coalesce(list_min([strpos('KQRBN', p) FOR p IN regexp_extract_all(move, '=([QRBN])', 1)]), 0)::TINYINT
           AS pawn_promotion,
       coalesce(list_position(['+', '#'], move[-1]), 0)::TINYINT AS position
FROM tokens
