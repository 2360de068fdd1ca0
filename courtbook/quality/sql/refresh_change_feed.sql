-- uses: staged_player_statistics
WITH incoming AS (
    SELECT * FROM staged_player_statistics WHERE NOT (repeated OR overflows)
    QUALIFY run_date = max(run_date) OVER (PARTITION BY game_id, person_id)
), compared AS (
    SELECT *,
        list_sort([name FOR name IN json_keys(was) IF (was ->> name) IS DISTINCT FROM (now ->> name)]) AS differing
    FROM (SELECT person_id, game_id, run_date, to_json(incoming) AS now FROM incoming)
    FULL JOIN (
        SELECT person_id, game_id, to_json(line) AS was FROM player_statistics AS line
        WHERE game_id IN (SELECT game_id FROM incoming)
    ) USING (person_id, game_id)
)
SELECT person_id, game_id,
    CASE
        WHEN was IS NULL THEN 'insert' WHEN now IS NULL THEN 'stale' WHEN differing = [] THEN 'unchanged' ELSE 'update'
    END AS change_type,
    run_date, if(change_type = 'update', array_to_string(differing, ','), NULL) AS changed_columns
FROM compared
