-- uses: appearances
SELECT person_id, season, game_type, count(*) AS n_games, sum(num_minutes)::BIGINT AS num_minutes,
    sum(points)::BIGINT AS points, sum(rebounds_total)::BIGINT AS rebounds_total, sum(assists)::BIGINT AS assists,
    avg(points) AS points_per_game,
    sum(points) FILTER (shots IS NOT NULL) / nullif(2 * sum(shots) FILTER (points IS NOT NULL), 0)::DOUBLE
        AS true_shooting,
    count(*) FILTER (n_tens >= 2) AS double_doubles, count(*) FILTER (n_tens >= 3) AS triple_doubles
FROM (
    SELECT *, field_goals_attempted + 0.44 * free_throws_attempted AS shots,
        len([n FOR n IN [points, rebounds_total, assists, steals, blocks] IF n >= 10]) AS n_tens
    FROM appearances
)
GROUP BY person_id, season, game_type
