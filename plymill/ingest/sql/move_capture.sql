SELECT src_row, move_num, move, capture FROM $classified_tokens
