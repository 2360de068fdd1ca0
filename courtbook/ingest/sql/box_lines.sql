-- The box measures of every team and every player with an id, and whether one overflows its column.
-- uses: document_sides, roster_entries
WITH boxes AS (
    SELECT run_date, game_id, team_id, NULL AS person_id, home, margin, team, charts,
        json_extract(team, '$.statistics') AS box,
        regexp_extract(team ->> '$.statistics.minutes', '^(\d+):[^:]*$', 1)
            || regexp_extract(team ->> '$.statistics.minutes', '^PT(\d+)M[^:]*$', 1) AS minutes_text
    FROM document_sides
    UNION ALL
    SELECT run_date, game_id, team_id, person_id, NULL, NULL, NULL, NULL,
        json_extract(entry, '$.statistics'),
        regexp_extract(entry ->> '$.statistics.minutes', '^(\d+)(:\d+(:.*)?)?$', 1)
    FROM roster_entries WHERE person_id IS NOT NULL
), numbers AS (
    SELECT * EXCLUDE (box, minutes_text),
        try_cast(minutes_text AS DOUBLE) AS count_num_minutes,
        try_cast(box ->> 'assists' AS DOUBLE) AS count_assists,
        try_cast(box ->> 'blocks' AS DOUBLE) AS count_blocks,
        try_cast(box ->> 'fieldGoalsAttempted' AS DOUBLE) AS count_field_goals_attempted,
        try_cast(box ->> 'fieldGoalsMade' AS DOUBLE) AS count_field_goals_made,
        try_cast(box ->> 'fieldGoalsPercentage' AS DOUBLE) AS field_goals_percentage,
        try_cast(box ->> 'foulsPersonal' AS DOUBLE) AS count_fouls_personal,
        try_cast(box ->> 'freeThrowsAttempted' AS DOUBLE) AS count_free_throws_attempted,
        try_cast(box ->> 'freeThrowsMade' AS DOUBLE) AS count_free_throws_made,
        try_cast(box ->> 'freeThrowsPercentage' AS DOUBLE) AS free_throws_percentage,
        try_cast(box ->> 'plusMinusPoints' AS DOUBLE) AS count_plus_minus_points,
        try_cast(box ->> 'points' AS DOUBLE) AS count_points,
        try_cast(box ->> 'reboundsDefensive' AS DOUBLE) AS count_rebounds_defensive,
        try_cast(box ->> 'reboundsOffensive' AS DOUBLE) AS count_rebounds_offensive,
        try_cast(box ->> 'reboundsTotal' AS DOUBLE) AS count_rebounds_total,
        try_cast(box ->> 'steals' AS DOUBLE) AS count_steals,
        try_cast(box ->> 'threePointersAttempted' AS DOUBLE) AS count_three_pointers_attempted,
        try_cast(box ->> 'threePointersMade' AS DOUBLE) AS count_three_pointers_made,
        try_cast(box ->> 'threePointersPercentage' AS DOUBLE) AS three_pointers_percentage,
        try_cast(box ->> 'turnovers' AS DOUBLE) AS count_turnovers
    FROM boxes
)
SELECT COLUMNS(lambda name: name NOT LIKE 'count%'),
    try_cast(trunc(COLUMNS('^count_(.*)')) AS INTEGER) AS "\1",
    (greatest(*COLUMNS('^count_')) >= 2147483648 OR least(*COLUMNS('^count_')) <= -2147483649) IS TRUE AS overflows
FROM numbers
