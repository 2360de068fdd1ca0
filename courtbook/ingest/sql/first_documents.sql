-- Per game and night, the first of three attempts that holds a document.
-- uses: fetches
SELECT * FROM fetches
WHERE outcome = 'ok' AND attempt <= 3
QUALIFY attempt = min(attempt) OVER (PARTITION BY game_id, run_date)
