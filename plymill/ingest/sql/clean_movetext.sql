SELECT src_row, an, len(string_split(an, ' '))::INT AS plies
FROM (SELECT src_row, regexp_replace(an, '[0-9]+\. | 1-0| 0-1| 1/2-1/2| \*', '', 'g') AS an FROM raw_games)
