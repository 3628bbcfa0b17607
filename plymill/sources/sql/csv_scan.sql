SELECT file_id, line_no,
       nullif(fields[list_position(names, 'Event')], '') AS event,
       nullif(fields[list_position(names, 'Result')], '') AS result,
       nullif(fields[list_position(names, 'UTCDate')], '') AS utcdate,
       nullif(fields[list_position(names, 'Opening')], '') AS opening,
       nullif(fields[list_position(names, 'Termination')], '') AS termination,
       nullif(fields[list_position(names, 'AN')], '') AS an
FROM $judged_csv_lines
WHERE reason IS NULL
