-- uses: team_results
WITH fielded AS (
    SELECT season, team_id, game_id, won, margin, list(person_id) AS lineup
    FROM team_results JOIN player_statistics USING (game_id, team_id) WHERE num_minutes > 0 GROUP BY ALL
)
SELECT season, team_id, person_id,
    count(*) FILTER (plays) AS games_with, count(*) FILTER (plays AND won) AS wins_with,
    avg(margin) FILTER (plays) AS margin_with,
    count(*) FILTER (NOT plays) AS games_without, count(*) FILTER (NOT plays AND won) AS wins_without,
    avg(margin) FILTER (NOT plays) AS margin_without
FROM (
    SELECT *, list_contains(lineup, person_id) AS plays
    FROM fielded
    JOIN (SELECT DISTINCT season, team_id, unnest(lineup) AS person_id FROM fielded) USING (season, team_id)
)
GROUP BY ALL
