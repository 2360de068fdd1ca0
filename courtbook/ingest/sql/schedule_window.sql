SELECT DISTINCT refresh_mode, game_id
FROM league_schedule
JOIN (VALUES ('yesterday', NULL, -1), ('today', NULL, 0), ('tomorrow', NULL, 1), ('last_three_days', -3, -1))
    AS modes (refresh_mode, earliest, latest)
    ON game_date_time_est::DATE - (SELECT max(run_date) FROM game_pages) BETWEEN coalesce(earliest, -1e9) AND latest
WHERE game_id IS NOT NULL
