SELECT src_row, move_num::INT AS move_num, (2 - move_num % 2)::TINYINT AS player, move
FROM (
    SELECT src_row, unnest(range(1, plies + 1)) AS move_num, unnest(string_split(an, ' ')) AS move
    FROM $clean_movetext
)
