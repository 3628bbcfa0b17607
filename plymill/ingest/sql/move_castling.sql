SELECT src_row, move_num, move, castling FROM $classified_tokens
