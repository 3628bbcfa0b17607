-- The raw games with their list of plies.
SELECT *,
       [rtrim(word, '!?')
        FOR word IN string_split(regexp_replace(coalesce(an, ''), '\{[^}]*\}', ' ', 'g'), ' ')
        IF regexp_matches(word, '^[A-Za-z]')] AS plies
FROM raw_games
