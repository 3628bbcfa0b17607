SELECT src_row, move_num, move, pawn_promotion FROM $classified_tokens
