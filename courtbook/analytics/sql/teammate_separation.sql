-- uses: teammates
WITH RECURSIVE reached (person_id, degrees, via_person_id) USING KEY (person_id) AS (
    (
        SELECT person_id, 0, NULL::BIGINT FROM player_statistics WHERE num_minutes > 0
        GROUP BY person_id ORDER BY count(*) DESC, person_id LIMIT 1
    )
    UNION ALL
    SELECT mate, min(degrees) + 1, min(person_id) FROM reached JOIN teammates USING (person_id)
    WHERE mate NOT IN (SELECT person_id FROM recurring.reached) GROUP BY mate
)
SELECT * FROM (SELECT DISTINCT person_id FROM teammates) LEFT JOIN reached USING (person_id)
