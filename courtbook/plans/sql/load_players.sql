-- uses: staged_players
SELECT * EXCLUDE (run_date) FROM (
    SELECT * FROM players
    UNION ALL BY NAME
    SELECT * EXCLUDE (unreadable, too_long, has_biography) FROM staged_players WHERE NOT (unreadable OR too_long)
)
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY run_date DESC NULLS LAST) = 1
