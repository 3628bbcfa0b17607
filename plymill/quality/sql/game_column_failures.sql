-- The failures of the nine checks on game columns, over a relation named tested.
FROM (
    SELECT count(*) - count(game_id) AS "not_null:game_id",
           count(*) - count(event) AS "not_null:event",
           count(*) - count(result) AS "not_null:result",
           count(*) - count(opening) AS "not_null:opening",
           count(*) - count(tournament) AS "not_null:tournament",
           count(DISTINCT game_id) FILTER (copies > 1) AS "unique:game_id",
           count(DISTINCT event) FILTER (event NOT IN ('Classical', 'Blitz', 'Bullet')) AS "accepted_values:event",
           count(DISTINCT result) FILTER (result NOT IN ('1-0', '0-1', '1/2-1/2')) AS "accepted_values:result",
           count(DISTINCT termination) FILTER (termination NOT IN ('Normal', 'Time forfeit'))
               AS "accepted_values:termination"
    FROM (SELECT *, count(*) OVER (PARTITION BY game_id) AS copies FROM tested)
)
UNPIVOT (failures FOR check_name IN (COLUMNS(*)))
SELECT check_name, if(check_name LIKE 'accepted%', 'warn', 'error') AS severity, failures
