-- uses: dated_games
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY game_date, game_id) AS game_no,
        row_number() OVER (PARTITION BY person_id, team_id ORDER BY game_date, game_id) AS team_game_no
    FROM player_statistics JOIN dated_games USING (game_id) WHERE team_id IS NOT NULL
)
SELECT person_id, row_number() OVER career AS stint_no, team_id, min(game_date) AS start_date,
    max(game_date) AS end_date, count(*) AS games_listed, lag(team_id) OVER career AS previous_team_id,
    coalesce(min(season) = lag(max(season)) OVER career, false) AS mid_season_move
FROM numbered GROUP BY person_id, team_id, game_no - team_game_no
WINDOW career AS (PARTITION BY person_id ORDER BY min(game_no))
