-- Each night's rows for the players table, with the two reasons to refuse one.
-- uses: roster_entries, clean_player_bios
WITH listed AS (
    SELECT run_date, person_id, [
        if(regexp_full_match(field, '[\s\pZ]*'), NULL, field)
        FOR field IN [entry ->> 'firstName', entry ->> 'familyName', lower(entry ->> 'position')]
    ] AS fields
    FROM roster_entries WHERE person_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, person_id ORDER BY page_game_id, home DESC, place) = 1
), people AS (
    SELECT run_date, clean_player_bios.*, true AS has_biography FROM listed JOIN clean_player_bios USING (person_id)
    UNION ALL BY NAME
    SELECT run_date, person_id, strip_accents(fields[1]) AS first_name, strip_accents(fields[2]) AS last_name,
        contains(fields[3], 'guard') AS is_guard, contains(fields[3], 'forward') AS is_forward,
        contains(fields[3], 'center') AS is_center, false AS unreadable, false AS has_biography
    FROM listed ANTI JOIN clean_player_bios USING (person_id)
)
SELECT *,
    (greatest(length(first_name), length(last_name), length(country)) > 50 OR length(school) > 100) IS TRUE AS too_long
FROM people
