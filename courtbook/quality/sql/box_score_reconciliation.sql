WITH sides AS (
    SELECT game_id, game_duration,
        unnest([home_team_id, away_team_id]) AS team_id, unnest([home_score, away_score]) AS score
    FROM games WHERE home_team_id IS DISTINCT FROM away_team_id
)
SELECT game_id, team_id, score, points AS team_points, player_points,
    q1_points::BIGINT + q2_points + q3_points + q4_points AS quarter_points,
    team_points IS DISTINCT FROM score AS team_differs, player_points IS DISTINCT FROM score AS players_differ,
    coalesce(quarter_points > score OR quarter_points < score AND game_duration <= 48, false) AS quarters_differ
FROM sides
LEFT JOIN team_statistics USING (game_id, team_id)
LEFT JOIN (SELECT game_id, team_id, sum(points)::BIGINT AS player_points FROM player_statistics GROUP BY ALL)
    USING (game_id, team_id)
WHERE team_id IS NOT NULL AND score IS NOT NULL AND (team_differs OR players_differ OR quarters_differ)
