-- uses: game_teams
WITH RECURSIVE slices AS (
    SELECT 0 AS slice_no, max(game_date) - INTERVAL 14 YEARS AS lower_bound, max(game_date) AS upper_bound
    FROM game_teams HAVING count(*) > 0
    UNION ALL
    SELECT slice_no + 1, lower_bound - INTERVAL 14 YEARS, lower_bound
    FROM slices WHERE lower_bound >= (SELECT min(game_date) FROM game_teams)
)
SELECT slices.*, count(game_id) AS game_rows, coalesce(sum(n_lines), 0)::BIGINT AS player_rows,
    min(game_date) AS oldest_game, max(game_date) AS newest_game
FROM slices
LEFT JOIN game_teams ON game_date > lower_bound AND game_date <= upper_bound
LEFT JOIN (SELECT game_id, count(*) AS n_lines FROM player_statistics GROUP BY game_id) USING (game_id)
GROUP BY ALL
