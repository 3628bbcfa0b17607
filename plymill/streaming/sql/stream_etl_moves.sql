SELECT * REPLACE (move_num::SMALLINT AS move_num)
FROM $classified_tokens
WHERE src_row IN (SELECT src_row FROM $screened_games WHERE early_reason IS NULL AND length(an) <= 540)
