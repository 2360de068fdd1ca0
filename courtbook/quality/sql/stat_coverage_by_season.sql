-- uses: dated_games
SELECT season, measure, count(*) AS n_rows, count(amount) AS n_filled, count(*) FILTER (amount = 0) AS n_zero,
    min(amount) AS min_value, max(amount) AS max_value, avg(amount) AS mean_value
FROM (SELECT game_id, COLUMNS(* EXCLUDE (person_id, game_id, team_id))::DOUBLE FROM player_statistics)
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE (game_id))))
LEFT JOIN dated_games USING (game_id)
GROUP BY ALL
