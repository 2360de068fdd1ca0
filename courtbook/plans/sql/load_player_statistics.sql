-- uses: staged_player_statistics
SELECT * EXCLUDE (run_date) FROM (
    SELECT * FROM player_statistics
    UNION ALL BY NAME
    SELECT * EXCLUDE (repeated, overflows) FROM staged_player_statistics WHERE NOT (repeated OR overflows)
)
QUALIFY row_number() OVER (PARTITION BY game_id, person_id ORDER BY run_date DESC NULLS LAST) = 1
