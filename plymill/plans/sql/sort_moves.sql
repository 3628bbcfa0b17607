SELECT * FROM $table_scan ORDER BY game_id, move_num, move_id
