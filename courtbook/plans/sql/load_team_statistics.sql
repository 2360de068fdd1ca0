-- uses: staged_team_statistics
SELECT * EXCLUDE (run_date) REPLACE (max(coach_id) OVER same_line AS coach_id) FROM (
    SELECT * FROM team_statistics
    UNION ALL BY NAME
    SELECT * EXCLUDE (repeated, overflows) FROM staged_team_statistics WHERE NOT (repeated OR overflows)
)
WINDOW same_line AS (PARTITION BY game_id, team_id)
QUALIFY row_number() OVER (same_line ORDER BY run_date DESC NULLS LAST) = 1
