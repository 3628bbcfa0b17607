WITH castlings AS (SELECT DISTINCT game_id, move_num, castling FROM loaded_moves WHERE castling != 0)
SELECT a.*, b.castling AS next_castling
FROM castlings AS a JOIN castlings AS b ON b.game_id = a.game_id AND b.move_num = a.move_num::INT + 1
