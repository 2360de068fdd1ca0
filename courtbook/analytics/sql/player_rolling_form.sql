-- uses: appearances
SELECT person_id, game_id, row_number() OVER career AS appearance_no,
    avg(points) OVER (career ROWS 9 PRECEDING) AS points_last_10,
    avg(rebounds_total) OVER (career ROWS 9 PRECEDING) AS rebounds_last_10,
    avg(assists) OVER (career ROWS 9 PRECEDING) AS assists_last_10,
    (sum(num_minutes) OVER (PARTITION BY person_id ORDER BY game_date::DATE RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT
        AS minutes_last_7_days,
    (points > coalesce(max(points) OVER (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1e18)) IS TRUE
        AS is_career_high
FROM appearances WINDOW career AS (PARTITION BY person_id ORDER BY game_date, game_id)
