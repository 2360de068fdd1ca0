-- uses: named_sides
SELECT side.* EXCLUDE (winner, home_team_id, at_home), line.* EXCLUDE (game_id, points)
FROM team_statistics AS line
JOIN named_sides AS side ON side.game_id = line.game_id AND at_home = (home IS TRUE)
