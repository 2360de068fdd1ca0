-- uses: team_results
SELECT team_id AS team_a, opponent_id AS team_b, count(*) AS n_games,
    count(*) FILTER (won) AS wins_a, count(*) FILTER (NOT won) AS wins_b,
    sum(scored)::BIGINT AS points_a, sum(allowed)::BIGINT AS points_b, max(abs(margin)) AS largest_margin,
    last(game_id ORDER BY game_date, game_id) AS last_game_id, max(game_date) AS last_game_date,
    last(if(won, team_id, opponent_id) ORDER BY game_date, game_id) AS last_winner
FROM team_results WHERE team_id < opponent_id GROUP BY team_id, opponent_id
