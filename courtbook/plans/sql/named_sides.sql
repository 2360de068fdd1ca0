-- Every published game from the side of each team.
-- uses: game_teams
SELECT game_id, game_date, winner, home_team_id, true AS at_home,
    home_team_city AS team_city, home_team_name AS team_name, home_score AS team_score,
    away_team_city AS opponent_team_city, away_team_name AS opponent_team_name,
    away_team_id AS opponent_team_id, away_score AS opponent_score
FROM game_teams
UNION ALL
SELECT game_id, game_date, winner, home_team_id, false, away_team_city, away_team_name, away_score,
    home_team_city, home_team_name, home_team_id, home_score
FROM game_teams
