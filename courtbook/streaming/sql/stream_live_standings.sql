-- uses: first_documents
WITH sides AS (
    SELECT game_date, unnest([home_team_id, away_team_id]) AS team_id,
        unnest([home_score, away_score]) AS scored, unnest([away_score, home_score]) AS allowed
    FROM (SELECT * FROM first_documents WHERE is_complete QUALIFY run_date = max(run_date) OVER (PARTITION BY game_id))
    WHERE home_team_id != away_team_id
)
SELECT team_id, count(*) AS n_games, count(*) FILTER (scored > allowed) AS wins,
    count(*) FILTER (scored < allowed) AS losses, count(*) FILTER (scored = allowed) AS ties,
    sum(scored)::BIGINT AS points_for, sum(allowed)::BIGINT AS points_against, max(game_date) AS last_game_date
FROM sides GROUP BY team_id
