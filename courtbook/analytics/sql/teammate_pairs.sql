-- uses: appearances
SELECT a.person_id AS person_a, b.person_id AS person_b, count(*) AS n_games,
    count(*) FILTER (team_id = a.winner) AS wins, count(DISTINCT team_id) AS n_teams,
    sum(coalesce(a.points, 0) + coalesce(b.points, 0))::BIGINT AS combined_points,
    min(a.game_date) AS first_game_date, max(a.game_date) AS last_game_date
FROM appearances AS a JOIN appearances AS b USING (game_id, team_id)
WHERE a.person_id < b.person_id GROUP BY ALL HAVING n_games >= 10
