WITH games AS (
    SELECT src_row, result, plies, [word FOR word IN string_split(an, ' ') IF word != ''][-1] AS ending,
           coalesce(ending IN ('1-0', '0-1', '1/2-1/2', '*'), false) AS has_result
    FROM $game_plies
    WHERE an IS NOT NULL
)
SELECT src_row, 'no_result' AS problem, result FROM games WHERE NOT has_result
UNION ALL
SELECT src_row, 'result_mismatch', result FROM games WHERE has_result AND result IS DISTINCT FROM ending
UNION ALL
SELECT src_row, 'mate_mismatch', result
FROM games
WHERE ends_with(plies[-1], '#') AND result IS DISTINCT FROM if(len(plies) % 2 = 1, '1-0', '0-1')
