WITH spaced AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY http_status ORDER BY fetched_at) AS pause
    FROM (SELECT DISTINCT * EXCLUDE (html) FROM game_pages WHERE http_status IS DISTINCT FROM 200)
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 5 MINUTES) OVER (PARTITION BY http_status ORDER BY fetched_at) AS burst_no
    FROM spaced
)
SELECT http_status, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_fetches,
    count(DISTINCT game_id) AS n_games
FROM numbered GROUP BY http_status, burst_no
