SELECT table_name, column_name, cell AS bad_value, count(*) AS n_rows
FROM $warehouse_cells
WHERE CASE column_name
    WHEN 'event' THEN cell NOT IN ('Classical', 'Blitz', 'Bullet')
    WHEN 'result' THEN cell NOT IN ('1-0', '0-1', '1/2-1/2')
    WHEN 'termination' THEN cell NOT IN ('Normal', 'Time forfeit')
    WHEN 'player' THEN cell NOT IN ('1', '2')
    WHEN 'castling' THEN cell NOT IN ('0', '1', '2')
    WHEN 'piece_name' THEN cell NOT IN ('1', '2', '3', '4', '5', '6')
    WHEN 'pawn_promotion' THEN cell NOT IN ('0', '2', '3', '4', '5')
    WHEN 'position' THEN cell NOT IN ('0', '1', '2')
END
GROUP BY ALL
