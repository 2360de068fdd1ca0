-- uses: team_results
SELECT CASE grouping(decade, season, game_type)
        WHEN 7 THEN 'all' WHEN 3 THEN 'decade' WHEN 1 THEN 'season' ELSE 'game_type'
    END AS grain,
    decade, season, game_type, count(DISTINCT game_id) AS n_games, count(DISTINCT team_id) AS n_teams,
    avg(scored + allowed) AS mean_total_points, avg(abs(margin)) AS mean_margin,
    avg((won = at_home)::INTEGER) AS home_win_share, avg((game_duration > 48)::INTEGER) AS overtime_share
FROM (SELECT *, season // 10 * 10 AS decade FROM team_results)
GROUP BY ROLLUP (decade, season, game_type) HAVING n_games > 0
