-- uses: fetches
SELECT listed.*, count(fetched_at) AS n_fetches, min(fetched_at) FILTER (outcome = 'ok') AS first_document_at,
    (epoch_us(first_document_at) - epoch_us(scheduled_at)) // 1000000 AS latency_seconds
FROM (SELECT DISTINCT game_id, game_date_time_est AS scheduled_at FROM league_schedule) AS listed
LEFT JOIN fetches
    ON fetches.game_id = listed.game_id AND fetched_at BETWEEN scheduled_at AND scheduled_at + INTERVAL 96 HOURS
WHERE listed.game_id IS NOT NULL AND scheduled_at IS NOT NULL
GROUP BY listed.game_id, scheduled_at
