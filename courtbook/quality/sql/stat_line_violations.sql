WITH judged AS (
    SELECT table_name, game_id, member_id,
        field_goals_made > field_goals_attempted OR three_pointers_made > three_pointers_attempted
            OR free_throws_made > free_throws_attempted AS made_over_attempted,
        three_pointers_made > field_goals_made AS threes_over_field_goals,
        points != 2 * field_goals_made + coalesce(three_pointers_made, 0) + free_throws_made AS points_sum,
        rebounds_total != rebounds_offensive + rebounds_defensive AS rebounds_sum,
        least(*COLUMNS('^(field_goals|free_throws|three_pointers|rebounds)_')) < 0
            OR least(assists, blocks, fouls_personal, num_minutes, points, steals, turnovers) < 0 AS negative,
        field_goals_attempted > 0
                AND abs(field_goals_percentage - field_goals_made / nullif(field_goals_attempted, 0)) > 0.001
            OR free_throws_attempted > 0
                AND abs(free_throws_percentage - free_throws_made / nullif(free_throws_attempted, 0)) > 0.001
            OR three_pointers_attempted > 0
                AND abs(three_pointers_percentage - three_pointers_made / nullif(three_pointers_attempted, 0)) > 0.001
            AS percentage
    FROM (
        SELECT 'player_statistics' AS table_name, person_id AS member_id, * FROM player_statistics
        UNION ALL BY NAME SELECT 'team_statistics' AS table_name, team_id AS member_id, * FROM team_statistics
    )
)
SELECT * EXCLUDE (broken)
FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE (table_name, game_id, member_id)) INTO NAME violation VALUE broken)
WHERE broken
