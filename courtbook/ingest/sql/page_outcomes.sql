-- uses: fetches
SELECT game_id, run_date, attempt, outcome, document_game_id, game_date,
    if(
        outcome = 'ok',
        coalesce(json_array_length(game, '$.homeTeam.players'), 0)
            + coalesce(json_array_length(game, '$.awayTeam.players'), 0),
        NULL
    )::INTEGER AS roster_entries
FROM fetches
