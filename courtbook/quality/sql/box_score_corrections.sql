-- uses: roster_entries
WITH nights AS (
    SELECT game_id, run_date, lag(run_date) OVER (PARTITION BY game_id ORDER BY run_date) AS previous_run_date
    FROM first_documents WHERE is_complete
    QUALIFY previous_run_date IS NOT NULL
), first_lines AS (
    SELECT page_game_id, run_date AS night, person_id, entry FROM roster_entries WHERE person_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY page_game_id, run_date, person_id ORDER BY home DESC, place) = 1
), compared AS (
    SELECT nights.*, person_id,
        any_value(entry) FILTER (night = previous_run_date) AS was, any_value(entry) FILTER (night = run_date) AS now
    FROM nights JOIN first_lines ON page_game_id = game_id AND night IN (run_date, previous_run_date)
    GROUP BY ALL
), fields AS (
    SELECT *, unnest(list_distinct(list_concat(json_keys(was, '$.statistics'), json_keys(now, '$.statistics'))))
        AS field_name
    FROM compared WHERE was IS NOT NULL AND now IS NOT NULL
)
SELECT * EXCLUDE (was, now), 'listed' AS field_name,
    (was IS NOT NULL)::BIGINT AS old_value, (now IS NOT NULL)::BIGINT AS new_value
FROM compared WHERE was IS NULL OR now IS NULL
UNION ALL
SELECT * EXCLUDE (was, now),
    trunc(try_cast(json_extract_string(was, '$.statistics.' || field_name) AS DOUBLE))::BIGINT AS old_value,
    trunc(try_cast(json_extract_string(now, '$.statistics.' || field_name) AS DOUBLE))::BIGINT AS new_value
FROM fields WHERE field_name NOT SIMILAR TO 'minutes|.*Percentage' AND old_value IS DISTINCT FROM new_value
