SELECT src_row, move_num, move, position FROM $classified_tokens
