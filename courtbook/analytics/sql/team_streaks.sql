-- uses: team_results
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY game_date, game_id) AS game_no,
        row_number() OVER (PARTITION BY team_id, won ORDER BY game_date, game_id) AS result_no,
        count(*) OVER (PARTITION BY team_id) AS n_all
    FROM team_results
)
SELECT team_id, arg_min(game_id, game_no) AS first_game_id, won, count(*) AS n_games,
    min(game_date) AS start_date, max(game_date) AS end_date, bool_or(game_no = n_all) AS is_ongoing
FROM numbered GROUP BY team_id, won, game_no - result_no HAVING n_games >= 3
