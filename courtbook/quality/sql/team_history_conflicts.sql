WITH played AS (
    SELECT team_id, year(game_date)::INTEGER AS game_year, count(DISTINCT game_id) AS n_games
    FROM (SELECT game_id, game_date, unnest([home_team_id, away_team_id]) AS team_id FROM games)
    WHERE team_id IS NOT NULL AND game_date IS NOT NULL GROUP BY ALL
), counted AS (
    SELECT played.*, count(history.team_id) AS n_listed,
        count(*) FILTER (game_year BETWEEN year_founded AND year_active_till) AS n_matches
    FROM played LEFT JOIN team_histories AS history USING (team_id) GROUP BY ALL
)
SELECT * EXCLUDE (n_listed),
    CASE WHEN n_listed = 0 THEN 'no_history' WHEN n_matches = 0 THEN 'gap' ELSE 'overlap' END AS problem
FROM counted WHERE n_matches != 1
