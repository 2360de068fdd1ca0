WITH single AS (
    SELECT person_id,
        if(regexp_full_match(COLUMNS(* EXCLUDE (person_id)), '[\s\pZ]*'), NULL, COLUMNS(* EXCLUDE (person_id)))
    FROM player_bios WHERE person_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY person_id) = 1
), readings AS (
    SELECT *,
        [if(regexp_full_match(piece, ' *\d+ *'), try_cast(piece AS INTEGER), NULL) FOR piece IN split(height, '-')]
            AS pieces,
        [
            CASE
                WHEN lower(pick) = 'undrafted' THEN -1
                WHEN pick SIMILAR TO ' *\d+ *' THEN try_cast(pick AS INTEGER)
            END
            FOR pick IN [draft_year, draft_round, draft_number]
        ] AS picks,
        try_strptime(left(birthdate, 10), '%Y-%m-%d')::DATE AS birth_date,
        if(weight SIMILAR TO ' *\d+ *', try_cast(weight AS INTEGER), NULL) AS body_weight
    FROM single
)
SELECT person_id, strip_accents(first_name) AS first_name, strip_accents(last_name) AS last_name, birth_date,
    school, country, 12 * pieces[1] + pieces[2] AS height, body_weight,
    position_text ILIKE '%guard%' AS is_guard, position_text ILIKE '%forward%' AS is_forward,
    position_text ILIKE '%center%' AS is_center,
    picks[1] AS draft_year, picks[2] AS draft_round, picks[3] AS draft_number,
    dleague_flag IS NOT DISTINCT FROM 'Y' AS dleague,
    birthdate IS NOT NULL AND birth_date IS NULL OR weight IS NOT NULL AND body_weight IS NULL
        OR list_count(picks) < list_count([readings.draft_year, readings.draft_round, readings.draft_number])
        AS unreadable
FROM readings
WHERE coalesce(len(pieces), 1) = 1 OR pieces[1] + pieces[2] IS NOT NULL
