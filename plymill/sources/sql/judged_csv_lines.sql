-- Every line after a header, with its values, its file's column names and the reason for rejecting it.
WITH lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header FROM csv_lines
),
unmarked AS (
    SELECT * REPLACE (if(is_header AND starts_with(line, chr(65279)), line[2:], line) AS line) FROM lines
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN
               [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
                FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)]
           END AS fields
    FROM unmarked
)
SELECT l.file_id, l.line_no, l.line, l.fields, h.fields AS names,
       CASE
           WHEN list_sort([n FOR n IN h.fields IF n IN ('Event', 'Result', 'UTCDate', 'Opening', 'Termination', 'AN')])
               IS DISTINCT FROM ['AN', 'Event', 'Opening', 'Result', 'Termination', 'UTCDate'] THEN 'bad_header'
           WHEN l.line = '' THEN 'blank'
           WHEN l.line = h.line THEN 'repeated_header'
           WHEN l.fields IS NULL THEN 'bad_quoting'
           WHEN len(l.fields) != len(h.fields) THEN 'field_count'
       END AS reason
FROM parsed AS l JOIN parsed AS h ON h.file_id = l.file_id AND h.is_header
WHERE NOT l.is_header
