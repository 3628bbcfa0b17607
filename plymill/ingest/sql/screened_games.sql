-- The raw games, each with the reason given by the first filter that it fails.
WITH early AS (
    SELECT *,
           CASE
               WHEN result = '*' OR termination IN ('Abandoned', 'Rules infraction') THEN 'unfinished'
               WHEN coalesce(length(an), 0) <= 50 THEN 'too_short'
               WHEN contains(an, '[%eval') THEN 'annotated'
           END AS early_reason
    FROM raw_games
)
SELECT *,
       CASE
           WHEN early_reason IS NOT NULL THEN early_reason
           WHEN opening IS NOT NULL
               AND 800000 * count(*) FILTER (early_reason IS NULL) OVER (PARTITION BY opening)
                   < 1500 * count(*) OVER () THEN 'rare_opening'
           WHEN length(an) > 540 THEN 'too_long'
       END AS reason
FROM early
