SELECT *, arg_max(status, list_position(['pass', 'warn', 'error'], status)) OVER () AS run_status
FROM (
    SELECT 'staged_games' AS model, * FROM $quality_report_games
    UNION ALL SELECT 'staged_moves', * FROM $quality_report_moves
    UNION ALL SELECT * FROM $quality_report_analyses
)
