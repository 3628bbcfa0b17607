WITH matched AS (
    SELECT src_row, move_num, move,
           regexp_extract(
               move, '\A(([KQRBN]?)[a-h]?[1-8]?([a-h]?x)?[a-h][1-8](=[QRBN])?([+#])?)\z',
               ['whole', 'piece', 'takes', 'becomes', 'mark']
           ) AS part
    FROM $explode_moves
)
SELECT src_row, move_num, move, CASE WHEN part.whole != '' THEN part.piece END AS piece_name,
       nullif(part.takes, '') AS capture, nullif(part.becomes, '') AS promotion, nullif(part.mark, '') AS position
FROM matched
