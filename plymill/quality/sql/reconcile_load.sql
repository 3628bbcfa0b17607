WITH raw_games AS (SELECT game_id AS src_row, * EXCLUDE (game_id) FROM source_games),
expected_games AS (SELECT src_row AS game_id, * FROM $cast_games),
expected_plies AS (SELECT src_row AS game_id, * FROM $classified_tokens),
plies AS (
    SELECT game_id, count(m.move_id) AS copies, count(e.src_row) > 0 AS is_expected,
           bool_or(
               (m.move, m.player, m.castling, m.piece_name, m.capture, m.pawn_promotion, m.position)
               IS DISTINCT FROM (e.move, e.player, e.castling, e.piece_name, e.capture, e.pawn_promotion, e.position)
           ) AS differs
    FROM loaded_moves AS m FULL JOIN expected_plies AS e USING (game_id, move_num)
    GROUP BY game_id, move_num
),
per_game AS (
    SELECT game_id, count_if(is_expected AND copies = 0) AS lost,
           count_if(is_expected AND copies > 0 AND differs) AS changed,
           sum(copies) - count_if(is_expected AND copies > 0) AS extra
    FROM plies
    GROUP BY game_id
),
compared AS (
    SELECT game_id, e.src_row, coalesce(copies, 0) AS game_rows,
           CASE WHEN e.src_row IS NOT NULL AND copies > 0 THEN nullif(concat_ws(
               ',',
               CASE WHEN e.event IS DISTINCT FROM g.event THEN 'event' END,
               CASE WHEN e.opening IS DISTINCT FROM g.opening THEN 'opening' END,
               CASE WHEN e.result IS DISTINCT FROM g.result THEN 'result' END,
               CASE WHEN e.termination IS DISTINCT FROM g.termination THEN 'termination' END,
               CASE WHEN e.tournament IS DISTINCT FROM g.tournament THEN 'tournament' END,
               CASE WHEN e.utcdate IS DISTINCT FROM g.utcdate THEN 'utcdate' END
           ), '') END AS changed_columns,
           coalesce(lost, 0)::BIGINT AS lost_plies, coalesce(changed, 0)::BIGINT AS changed_plies,
           coalesce(extra, 0)::BIGINT AS extra_rows
    FROM expected_games AS e
    FULL JOIN (SELECT *, count(*) AS copies FROM loaded_games GROUP BY ALL) AS g USING (game_id)
    FULL JOIN per_game USING (game_id)
)
SELECT game_id,
       CASE
           WHEN src_row IS NULL THEN 'extra'
           WHEN game_rows = 0 THEN 'lost'
           WHEN game_rows > 1 OR changed_columns IS NOT NULL OR lost_plies + changed_plies + extra_rows > 0
               THEN 'changed'
       END AS status,
       * EXCLUDE (game_id, src_row)
FROM compared
WHERE status IS NOT NULL
