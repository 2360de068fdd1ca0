SELECT game_id, first_value(game_id) OVER (copies ORDER BY player_rows DESC, game_id) AS keep_game_id,
    count(*) OVER copies AS group_size, player_rows
FROM (SELECT *, (SELECT count(*) FROM player_statistics WHERE game_id = games.game_id) AS player_rows FROM games)
WHERE game_date IS NOT NULL AND home_team_id != away_team_id AND home_score IS NOT NULL AND away_score IS NOT NULL
WINDOW copies AS (PARTITION BY game_date::DATE, list_sort([[home_team_id, home_score], [away_team_id, away_score]]))
QUALIFY group_size > 1
