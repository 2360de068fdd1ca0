-- uses: staged_players
SELECT * EXCLUDE (too_long), NOT (too_long OR unreadable) AS accepted FROM staged_players
