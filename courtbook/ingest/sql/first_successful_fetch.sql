-- uses: first_documents
SELECT game_id, run_date, attempt, fetched_at, is_complete,
    try_cast(trunc(home_score) AS INTEGER) AS home_score, try_cast(trunc(away_score) AS INTEGER) AS away_score
FROM first_documents
