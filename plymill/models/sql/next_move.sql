WITH placed AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY move_num, move_id) AS place FROM $staged_moves
)
SELECT a.move_id, a.game_id, a.move_num, a.player, a.move, a.castling,
       b.move_num AS next_move_num, b.player AS next_player, b.move AS next_move, b.castling AS next_castling
FROM placed AS a LEFT JOIN placed AS b ON b.game_id = a.game_id AND b.place = a.place + 1
