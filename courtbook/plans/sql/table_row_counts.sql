SELECT 'players' AS table_name, count(*) AS n_rows FROM players
UNION ALL SELECT 'teams', count(*) FROM teams
UNION ALL SELECT 'games', count(*) FROM games
UNION ALL SELECT 'team_statistics', count(*) FROM team_statistics
UNION ALL SELECT 'player_statistics', count(*) FROM player_statistics
UNION ALL SELECT 'player_bios', count(*) FROM player_bios
UNION ALL SELECT 'team_histories', count(*) FROM team_histories
UNION ALL SELECT 'league_schedule', count(*) FROM league_schedule
UNION ALL SELECT 'arenas', count(*) FROM arenas
UNION ALL SELECT 'coaches', count(*) FROM coaches
