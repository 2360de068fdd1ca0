-- uses: load_players, load_games, load_team_statistics, load_player_statistics
SELECT game_id, game_date, home_score, away_score, arena_id, coalesce(n_team_lines, 0) AS team_rows,
    count(line.person_id) AS player_rows, count(known.person_id) AS known_players,
    coalesce(sum(points), 0)::BIGINT AS player_points
FROM load_games
LEFT JOIN (SELECT game_id, count(*) AS n_team_lines FROM load_team_statistics GROUP BY game_id) USING (game_id)
LEFT JOIN load_player_statistics AS line USING (game_id)
LEFT JOIN load_players AS known ON known.person_id = line.person_id
GROUP BY ALL
