-- uses: named_sides
SELECT first_name, last_name, line.* EXCLUDE (team_id), game_date,
    team_city AS player_team_city, team_name AS player_team_name, opponent_team_city, opponent_team_name,
    ((team_id = winner) IS TRUE)::INTEGER AS win, at_home::INTEGER AS home
FROM player_statistics AS line
JOIN players USING (person_id)
JOIN named_sides AS side ON side.game_id = line.game_id AND at_home = ((team_id = home_team_id) IS TRUE)
