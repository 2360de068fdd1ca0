-- uses: team_results
WITH course AS (
    SELECT *, sum(sign(margin)) OVER (
        PARTITION BY season, tournament_round, team_id, opponent_id ORDER BY game_date, game_id
    ) AS ahead
    FROM team_results WHERE game_type = 'Playoffs' AND team_id < opponent_id
)
SELECT season, tournament_round, team_id AS team_a, opponent_id AS team_b,
    count(*) FILTER (won) AS wins_a, count(*) FILTER (NOT won) AS wins_b,
    string_agg(if(won, 'A', 'B'), '' ORDER BY game_date, game_id) AS results, min(game_date) AS start_date,
    CASE WHEN wins_a > wins_b THEN team_a WHEN wins_a < wins_b THEN team_b END AS series_winner,
    CASE WHEN wins_a > wins_b THEN min(ahead) < 0 WHEN wins_a < wins_b THEN max(ahead) > 0 END AS came_from_behind
FROM course GROUP BY season, tournament_round, team_id, opponent_id
