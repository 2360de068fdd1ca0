WITH pointers (table_name, column_name, missing_id, parent) AS (
    SELECT 'games', 'home_team_id', home_team_id, 'teams' FROM games
    UNION ALL SELECT 'games', 'away_team_id', away_team_id, 'teams' FROM games
    UNION ALL SELECT 'games', 'winner', winner, 'teams' FROM games
    UNION ALL SELECT 'games', 'arena_id', arena_id, 'arenas' FROM games
    UNION ALL SELECT 'team_histories', 'team_id', team_id, 'teams' FROM team_histories
    UNION ALL SELECT 'team_statistics', 'team_id', team_id, 'teams' FROM team_statistics
    UNION ALL SELECT 'team_statistics', 'game_id', game_id, 'games' FROM team_statistics
    UNION ALL SELECT 'team_statistics', 'coach_id', coach_id, 'coaches' FROM team_statistics
    UNION ALL SELECT 'player_statistics', 'team_id', team_id, 'teams' FROM player_statistics
    UNION ALL SELECT 'player_statistics', 'game_id', game_id, 'games' FROM player_statistics
    UNION ALL SELECT 'player_statistics', 'person_id', person_id, 'players' FROM player_statistics
), present (missing_id, parent) AS (
    SELECT team_id, 'teams' FROM teams
    UNION ALL SELECT game_id, 'games' FROM games
    UNION ALL SELECT person_id, 'players' FROM players
    UNION ALL SELECT arena_id, 'arenas' FROM arenas
    UNION ALL SELECT coach_id, 'coaches' FROM coaches
)
SELECT table_name, column_name, missing_id, count(*) AS n_rows
FROM pointers ANTI JOIN present USING (missing_id, parent)
WHERE missing_id IS NOT NULL GROUP BY ALL
