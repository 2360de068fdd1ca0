-- uses: team_results
WITH rested AS (
    SELECT *,
        game_date::DATE - lag(game_date::DATE) OVER (PARTITION BY team_id, season ORDER BY game_date, game_id) AS gap
    FROM team_results QUALIFY gap IS NOT NULL
)
SELECT least(host.gap, 4)::INTEGER AS home_gap, least(guest.gap, 4)::INTEGER AS away_gap, count(*) AS n_games,
    count(*) FILTER (host.won) AS home_wins, avg(host.won::INTEGER) AS home_win_share, avg(host.margin) AS mean_margin
FROM rested AS host JOIN rested AS guest USING (game_id)
WHERE host.at_home AND NOT guest.at_home GROUP BY ALL
