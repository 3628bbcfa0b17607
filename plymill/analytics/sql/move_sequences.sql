-- Every occurrence of three consecutive plies.
SELECT src_row, opening, unnest([array_to_string(plies[i:i + 2], ' ') FOR i IN range(1, len(plies) - 1)]) AS sequence
FROM $game_plies
