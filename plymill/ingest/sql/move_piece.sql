SELECT src_row, move_num, move, piece_name FROM $classified_tokens
