-- uses: staged_games
SELECT * EXCLUDE (repeated, overflows), NOT (repeated OR overflows) AS accepted FROM staged_games
