-- uses: appearances
WITH running AS (
    SELECT person_id, measure, game_id, game_date,
        (sum(coalesce(amount, 0)) OVER career)::BIGINT AS career_total, row_number() OVER career AS games_needed
    FROM appearances UNPIVOT INCLUDE NULLS (amount FOR measure IN (points, rebounds_total, assists))
    WINDOW career AS (PARTITION BY person_id, measure ORDER BY game_date, game_id)
), reached AS (
    SELECT * FROM running
    JOIN (SELECT unnest([100, 250, 500, 1000, 2500, 5000, 10000]) AS milestone) ON career_total >= milestone
    QUALIFY games_needed = min(games_needed) OVER (PARTITION BY person_id, measure, milestone)
)
SELECT *, rank() OVER (PARTITION BY measure, milestone ORDER BY games_needed) AS speed_rank FROM reached
