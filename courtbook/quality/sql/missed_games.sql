-- uses: first_documents
SELECT game_id, scheduled_at,
    CASE
        WHEN game_id NOT IN (SELECT game_id FROM game_pages) THEN 'never_fetched'
        WHEN game_id IN (SELECT game_id FROM first_documents) THEN 'incomplete'
        ELSE 'fetch_failed'
    END AS reason,
    (SELECT count(DISTINCT run_date) FROM game_pages WHERE game_id = listed.game_id)::INTEGER AS nights_tried,
    scheduled_at::DATE < (SELECT max(run_date) - 2 FROM game_pages) AS needs_catch_up
FROM (SELECT game_id, max(game_date_time_est) AS scheduled_at FROM league_schedule GROUP BY game_id) AS listed
ANTI JOIN games USING (game_id)
ANTI JOIN (SELECT game_id FROM first_documents WHERE is_complete) USING (game_id)
WHERE game_id IS NOT NULL AND scheduled_at::DATE < (SELECT max(run_date) FROM game_pages)
