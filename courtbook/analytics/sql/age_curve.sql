-- uses: appearances
WITH aged AS (
    SELECT *,
        ((strftime(game_date, '%Y%m%d')::INTEGER - strftime(birth_date, '%Y%m%d')::INTEGER) // 10000) AS age,
        unnest([
            if(is_guard, 'guard', NULL), if(is_forward, 'forward', NULL), if(is_center, 'center', NULL),
            if(is_guard OR is_forward OR is_center, NULL, 'unknown')
        ]) AS position_group
    FROM appearances JOIN players USING (person_id)
    WHERE points + rebounds_total + assists IS NOT NULL AND birth_date <= game_date
)
SELECT position_group, age, count(DISTINCT person_id) AS n_players, count(*) AS n_appearances,
    avg(num_minutes) AS minutes_per_game, 36 * sum(points) / sum(num_minutes) AS points_per_36,
    36 * sum(rebounds_total) / sum(num_minutes) AS rebounds_per_36,
    36 * sum(assists) / sum(num_minutes) AS assists_per_36
FROM aged WHERE position_group IS NOT NULL GROUP BY position_group, age
