WITH named AS (
    SELECT row_number() OVER (ORDER BY file_id, line_no) - 1 AS src_row,
           [nullif(fields[list_position(names, header)], '') FOR header IN [
               'Event', 'White', 'Black', 'Result', 'UTCDate', 'UTCTime', 'WhiteElo', 'BlackElo', 'ECO', 'Opening',
               'TimeControl', 'Termination', 'AN'
           ]] AS v
    FROM $judged_csv_lines
    WHERE reason IS NULL
)
SELECT src_row, v[1] AS event, v[2] AS white, v[3] AS black, v[4] AS result, v[5] AS utcdate, v[6] AS utctime,
       CASE WHEN regexp_full_match(v[7], '-?[0-9]+') THEN try_cast(v[7] AS INT) END AS white_elo,
       CASE WHEN regexp_full_match(v[8], '-?[0-9]+') THEN try_cast(v[8] AS INT) END AS black_elo,
       v[9] AS eco, v[10] AS opening, v[11] AS time_control, v[12] AS termination, v[13] AS an
FROM named
