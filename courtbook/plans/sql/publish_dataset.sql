-- uses: detailed_games, detailed_team_stats, detailed_player_stats, table_row_counts
WITH published AS (
    SELECT 'games' AS export_name, count(*) AS n_rows, min(game_date) AS oldest_game, max(game_date) AS newest_game
    FROM detailed_games
    UNION ALL SELECT 'team_statistics', count(*), min(game_date), max(game_date) FROM detailed_team_stats
    UNION ALL SELECT 'player_statistics', count(*), min(game_date), max(game_date) FROM detailed_player_stats
)
SELECT *, if(n_rows = 0, 'empty', 'written') AS status FROM (
    SELECT *, (SELECT count(*) FROM games ANTI JOIN game_teams USING (game_id)) AS dropped_games FROM published
    UNION ALL BY NAME
    SELECT table_name AS export_name, n_rows FROM table_row_counts
    WHERE table_name NOT IN ('teams', 'games', 'team_statistics', 'player_statistics')
)
