-- uses: staged_games, staged_team_statistics, staged_player_statistics, staged_players
WITH keyed AS (
    SELECT run_date, 'games' AS table_name, game_id, NULL::BIGINT AS member_id, repeated, overflows FROM staged_games
    UNION ALL SELECT run_date, 'team_statistics', game_id, team_id, repeated, overflows FROM staged_team_statistics
    UNION ALL
    SELECT run_date, 'player_statistics', game_id, person_id, repeated, overflows FROM staged_player_statistics
), faults AS (
    SELECT run_date, table_name, 'duplicate_key' AS violation, game_id, member_id FROM keyed WHERE repeated
    UNION ALL SELECT run_date, table_name, 'out_of_range', game_id, member_id FROM keyed WHERE overflows
    UNION ALL SELECT run_date, 'documents', 'incomplete', game_id, NULL FROM first_documents WHERE NOT is_complete
    UNION ALL
    SELECT run_date, 'player_statistics', 'no_person_id', game_id, NULL FROM roster_entries WHERE person_id IS NULL
    UNION ALL SELECT run_date, 'players', 'too_long', NULL, person_id FROM staged_players WHERE too_long
    UNION ALL SELECT run_date, 'players', 'unreadable', NULL, person_id FROM staged_players WHERE unreadable
)
SELECT *, count(*) AS n_rows FROM faults GROUP BY ALL
