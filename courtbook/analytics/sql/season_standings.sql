-- uses: team_results
WITH records AS (
    SELECT season, team_id, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
        count(*) FILTER (won AND at_home) AS home_wins,
        sum(scored)::BIGINT AS points_for, sum(allowed)::BIGINT AS points_against,
        wins / count(*) AS win_share, year(max(game_date)) AS last_year
    FROM team_results WHERE game_type = 'Regular Season' GROUP BY season, team_id
)
SELECT * EXCLUDE (last_year), rank() OVER (PARTITION BY season ORDER BY win_share DESC) AS season_rank,
    (
        SELECT team_name FROM team_histories
        WHERE team_id = records.team_id AND last_year BETWEEN year_founded AND year_active_till
        ORDER BY year_founded DESC, team_name NULLS LAST LIMIT 1
    ) AS team_name
FROM records
