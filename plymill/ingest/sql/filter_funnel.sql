WITH games AS (
    SELECT plies,
           coalesce(list_position(['unfinished', 'too_short', 'annotated', 'rare_opening', 'too_long'], reason), 7)
               AS dropped_at
    FROM $screened_games JOIN $clean_movetext USING (src_row)
),
stages (stage_no, stage) AS (
    VALUES (0, 'read'), (1, 'finished'), (2, 'min_length'), (3, 'unannotated'),
           (4, 'common_openings'), (5, 'max_length'), (6, 'explode')
)
SELECT stage_no, stage,
       count(dropped_at) AS rows_in,
       count(*) FILTER (dropped_at = stage_no) AS rows_removed,
       coalesce(sum(if(stage_no = 6, plies, 1)) FILTER (dropped_at > stage_no), 0)::BIGINT AS rows_out
FROM stages LEFT JOIN games ON dropped_at >= stage_no
GROUP BY stage_no, stage
