WITH words AS (
    SELECT person_id,
        unnest(regexp_extract_all(lower(strip_accents(concat_ws(' ', first_name, last_name))), '\pL+')) AS word
    FROM players
), matching AS (
    SELECT DISTINCT person_id, unnest([left(word, n) FOR n IN [2, 3, 4] IF length(word) >= n]) AS name_prefix FROM words
)
SELECT name_prefix, count(*) AS n_players,
    list(person_id ORDER BY coalesce(n_games, 0) DESC, person_id)[:5] AS top_person_ids
FROM matching
LEFT JOIN (SELECT person_id, count(*) AS n_games FROM player_statistics WHERE num_minutes > 0 GROUP BY ALL)
    USING (person_id)
GROUP BY name_prefix
