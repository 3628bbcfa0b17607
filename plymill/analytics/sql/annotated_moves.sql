WITH parts AS (
    -- Split at the comments: part i of the text is followed by comment i.
    SELECT src_row, unnest(texts) AS text, unnest(comments) AS comment, generate_subscripts(texts, 1) AS part
    FROM (
        SELECT src_row, regexp_split_to_array(an, '\{[^}]*\}') AS texts, regexp_extract_all(an, '\{[^}]*\}') AS comments
        FROM raw_games
        WHERE contains(an, '{')
    )
),
counted AS (
    SELECT *, (sum(len(words)) OVER (PARTITION BY src_row ORDER BY part))::INT AS so_far
    FROM (SELECT *, [w FOR w IN string_split(text, ' ') IF regexp_matches(w, '^[A-Za-z]')] AS words FROM parts)
),
plies AS (
    SELECT src_row, (so_far - len(words) + generate_subscripts(words, 1))::INT AS move_num, unnest(words) AS word
    FROM counted
),
remarks AS (
    SELECT src_row, so_far AS move_num, string_agg(comment, '' ORDER BY part) AS said,
           regexp_extract(said, '\[%clk ([0-9]+):([0-9]{2}):([0-9]{2})\]', ['h', 'm', 's']) AS clock
    FROM counted
    GROUP BY src_row, so_far
)
SELECT src_row, move_num, rtrim(word, '!?') AS move, nullif(regexp_extract(word, '[!?]*\z'), '') AS glyph,
       try_cast(
           round(try_cast(regexp_extract(said, '\[%eval (-?[0-9]+(\.[0-9]{1,3})?)[0-9]*\]', 1) AS DECIMAL(30, 3)) * 100)
           AS INT
       ) AS eval_cp,
       try_cast(regexp_extract(said, '\[%eval #(-?[0-9]+)\]', 1) AS INT) AS mate_in,
       try_cast(
           try_cast(clock.h AS DOUBLE) * 3600 + try_cast(clock.m AS INT) * 60 + try_cast(clock.s AS INT) AS INT
       ) AS clock_seconds
FROM plies LEFT JOIN remarks USING (src_row, move_num)
