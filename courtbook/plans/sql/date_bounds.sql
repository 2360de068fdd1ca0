-- uses: game_teams
SELECT min(game_date) AS oldest_game, max(game_date) AS newest_game FROM game_teams
