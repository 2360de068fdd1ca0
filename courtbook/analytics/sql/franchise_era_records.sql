-- uses: team_results
SELECT era.*, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
    count(*) FILTER (won AND game_type = 'Playoffs') AS playoff_wins,
    min(game_date) AS first_game_date, max(game_date) AS last_game_date
FROM (SELECT DISTINCT * FROM team_histories WHERE team_id + year_founded + year_active_till IS NOT NULL) AS era
LEFT JOIN team_results AS result
    ON result.team_id = era.team_id AND year(game_date) BETWEEN year_founded AND year_active_till
GROUP BY ALL
