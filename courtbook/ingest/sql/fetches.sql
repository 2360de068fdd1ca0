-- Every distinct fetch with its outcome and, if it holds one, its game document.
WITH scripts AS (
    SELECT DISTINCT * EXCLUDE (html),
        regexp_extract_all(
            html,
            '(?is)<script(?:\s[^>]*?)?\stype\s*=\s*["'']?(?-i:application/json)["'']?(?:\s[^>]*)?>(.*?)</script',
            1
        )[1] AS script
    FROM game_pages
), parsed AS (
    SELECT *, json_extract(if(json_valid(script), script, NULL), '$.props.pageProps.game') AS found
    FROM scripts
), judged AS (
    SELECT *,
        CASE
            WHEN http_status IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN script IS NULL THEN 'no_script'
            WHEN NOT json_valid(script) THEN 'bad_json'
            WHEN json_type(found) = 'OBJECT' AND len(json_keys(found)) > 0 THEN 'ok'
            ELSE 'no_game'
        END AS outcome,
        if(outcome = 'ok', found, NULL) AS game
    FROM parsed
), headers AS (
    SELECT * EXCLUDE (script, found),
        try_cast(game ->> 'gameId' AS BIGINT) AS document_game_id,
        try_strptime(left(game ->> 'gameEt', 19), '%Y-%m-%dT%H:%M:%S') AS game_date,
        try_cast(game ->> '$.homeTeam.teamId' AS BIGINT) AS home_team_id,
        try_cast(game ->> '$.awayTeam.teamId' AS BIGINT) AS away_team_id,
        try_cast(game ->> '$.homeTeam.score' AS DOUBLE) AS home_score,
        try_cast(game ->> '$.awayTeam.score' AS DOUBLE) AS away_score
    FROM judged
)
SELECT *,
    game_date IS NOT NULL
        AND document_game_id + home_team_id + away_team_id + home_score + away_score IS NOT NULL AS is_complete
FROM headers
