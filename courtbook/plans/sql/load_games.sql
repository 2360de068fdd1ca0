-- uses: staged_games
SELECT * EXCLUDE (run_date) REPLACE (
    max(arena_id) OVER same_game AS arena_id,
    max(game_type) OVER same_game AS game_type,
    max(tournament_round) OVER same_game AS tournament_round
) FROM (
    SELECT * FROM games
    UNION ALL BY NAME
    SELECT * EXCLUDE (repeated, overflows) FROM staged_games WHERE NOT (repeated OR overflows)
)
WINDOW same_game AS (PARTITION BY game_id)
QUALIFY row_number() OVER (same_game ORDER BY run_date DESC NULLS LAST) = 1
