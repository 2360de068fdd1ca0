-- Each night's team lines, with the two reasons to refuse one.
-- uses: box_lines
SELECT * EXCLUDE (person_id, margin, team, charts, quarters), nullif(margin, 0) > 0 AS win,
    quarters[1] AS q1_points, quarters[2] AS q2_points, quarters[3] AS q3_points, quarters[4] AS q4_points,
    (charts ->> 'benchPoints')::INTEGER AS bench_points,
    (charts ->> 'biggestLead')::INTEGER AS biggest_lead,
    (charts ->> 'biggestScoringRun')::INTEGER AS biggest_scoring_run,
    (charts ->> 'leadChanges')::INTEGER AS lead_changes,
    (charts ->> 'pointsFastBreak')::INTEGER AS points_fast_break,
    (charts ->> 'pointsFromTurnovers')::INTEGER AS points_from_turnovers,
    (charts ->> 'pointsInThePaint')::INTEGER AS points_in_the_paint,
    (charts ->> 'pointsSecondChance')::INTEGER AS points_second_chance,
    (charts ->> 'timesTied')::INTEGER AS times_tied,
    (team ->> 'timeoutsRemaining')::INTEGER AS timeouts_remaining,
    (team ->> 'teamWins')::INTEGER AS season_wins,
    (team ->> 'teamLosses')::INTEGER AS season_losses,
    count(*) OVER (PARTITION BY run_date, game_id, team_id) > 1 AS repeated
FROM (
    SELECT *, [
        ([listed FOR listed IN json_extract(team, '$.periods[*]') IF (listed ->> 'period')::INTEGER = n][-1]
            ->> 'score')::INTEGER
        FOR n IN [1, 2, 3, 4]
    ] AS quarters
    FROM box_lines WHERE person_id IS NULL
)
