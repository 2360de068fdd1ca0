-- uses: dated_games
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY game_date, game_id) AS game_no,
        row_number() OVER (PARTITION BY team_id, coach_id ORDER BY game_date, game_id) AS coached_no
    FROM team_statistics JOIN dated_games USING (game_id) WHERE coach_id IS NOT NULL
)
SELECT team_id, row_number() OVER (PARTITION BY team_id ORDER BY min(game_no)) AS tenure_no, coach_id, last_name,
    min(game_date) AS start_date, max(game_date) AS end_date, count(*) AS n_games,
    count(*) FILTER (win) AS wins, count(*) FILTER (NOT win) AS losses
FROM numbered LEFT JOIN coaches USING (coach_id)
GROUP BY team_id, coach_id, last_name, game_no - coached_no
