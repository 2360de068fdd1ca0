-- uses: roster_entries
SELECT person_id, run_date, page_game_id AS game_id, team_id, entry ->> 'firstName' AS first_name,
    entry ->> 'familyName' AS family_name, entry ->> 'position' AS position_text,
    count(*) OVER (PARTITION BY person_id) AS n_entries
FROM roster_entries WHERE person_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY run_date, page_game_id, home DESC, place) = 1
