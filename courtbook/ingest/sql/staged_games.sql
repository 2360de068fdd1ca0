-- Each night's rows for the games table, with the two reasons to refuse one.
-- uses: first_documents
WITH timed AS (
    SELECT *,
        coalesce(nullif(game ->> '$.homeTeam.statistics.minutes', ''), game ->> 'duration') AS written,
        try_cast(
            regexp_extract(written, '^(\d+):[^:]*$', 1) || regexp_extract(written, '^PT(\d+)M[^:]*$', 1) AS DOUBLE
        ) AS n_minutes,
        if(n_minutes >= 120, n_minutes / 5, n_minutes) AS duration,
        nullif(try_cast(game ->> 'attendance' AS DOUBLE), 0) AS crowd
    FROM first_documents WHERE is_complete
)
SELECT run_date, document_game_id AS game_id, game_date, try_cast(duration AS DECIMAL(6, 3)) AS game_duration,
    home_team_id, away_team_id,
    try_cast(trunc(home_score) AS INTEGER) AS home_score, try_cast(trunc(away_score) AS INTEGER) AS away_score,
    if(home_score > away_score, home_team_id, away_team_id) AS winner,
    try_cast(trunc(crowd) AS INTEGER) AS attendance,
    count(*) OVER (PARTITION BY run_date, document_game_id) > 1 AS repeated,
    (duration >= 1000 OR greatest(home_score, away_score, crowd) >= 2147483648) IS TRUE AS overflows
FROM timed
