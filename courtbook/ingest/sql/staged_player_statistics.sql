-- Each night's player lines, with the two reasons to refuse one.
-- uses: box_lines
SELECT * EXCLUDE (home, margin, team, charts),
    count(*) OVER (PARTITION BY run_date, game_id, person_id) > 1 AS repeated
FROM box_lines WHERE person_id IS NOT NULL
