SELECT game_id,
       concat_ws(' ', string_agg(entry, ' ' ORDER BY move_num), coalesce(result, '*')) AS an,
       count(entry)::INT AS plies
FROM $distinct_games
LEFT JOIN (
    SELECT game_id, move_num,
           if(move_num % 2 = 0, '', (move_num::INT + 1) // 2 || '. ') || coalesce(move, '--') AS entry
    FROM $distinct_plies
) USING (game_id)
GROUP BY game_id, result
