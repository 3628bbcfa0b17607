SELECT row_number() OVER (ORDER BY game_id, move_num) - 1 AS move_id,
       * EXCLUDE (src_row) REPLACE (move_num::SMALLINT AS move_num)
FROM $assign_game_id JOIN $classified_tokens USING (src_row)
