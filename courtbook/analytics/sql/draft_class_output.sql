SELECT draft_year, draft_round, count(*) AS n_players, count(*) FILTER (played > 0) AS n_played,
    sum(played)::BIGINT AS n_games, sum(scored)::BIGINT AS total_points, median(scored::DOUBLE) AS median_points,
    first(person_id ORDER BY scored DESC, person_id) AS best_person_id
FROM (
    SELECT person_id, draft_year, draft_round, count(game_id) AS played, coalesce(sum(points), 0) AS scored
    FROM players LEFT JOIN (SELECT * FROM player_statistics WHERE num_minutes > 0) USING (person_id) GROUP BY ALL
)
GROUP BY draft_year, draft_round
