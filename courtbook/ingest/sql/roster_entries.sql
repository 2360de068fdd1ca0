-- Every listed player of every complete first document.
-- uses: document_sides
SELECT run_date, page_game_id, game_id, home, team_id, place, entry,
    try_cast(entry ->> 'personId' AS BIGINT) AS person_id
FROM (
    SELECT * EXCLUDE (team, charts),
        unnest(json_extract(team, '$.players[*]')) AS entry,
        generate_subscripts(json_extract(team, '$.players[*]'), 1) AS place
    FROM document_sides
)
