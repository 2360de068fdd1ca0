-- Every value of every base table as text, and whether its column is a text column.
-- A column without values has one row whose cell is null.
-- uses: table_row_counts
WITH records AS (
    SELECT 'players' AS table_name, to_json(t) AS record FROM players AS t
    UNION ALL SELECT 'teams', to_json(t) FROM teams AS t
    UNION ALL SELECT 'games', to_json(t) FROM games AS t
    UNION ALL SELECT 'team_statistics', to_json(t) FROM team_statistics AS t
    UNION ALL SELECT 'player_statistics', to_json(t) FROM player_statistics AS t
    UNION ALL SELECT 'player_bios', to_json(t) FROM player_bios AS t
    UNION ALL SELECT 'team_histories', to_json(t) FROM team_histories AS t
    UNION ALL SELECT 'league_schedule', to_json(t) FROM league_schedule AS t
    UNION ALL SELECT 'arenas', to_json(t) FROM arenas AS t
    UNION ALL SELECT 'coaches', to_json(t) FROM coaches AS t
), cells AS (
    SELECT table_name, unnest(json_keys(record)) AS column_name, unnest(record ->> '$.*') AS content, 1 AS cell
    FROM records
)
SELECT table_name, column_name, cell, content, data_type = 'VARCHAR' AS is_text
FROM information_schema.columns SEMI JOIN table_row_counts USING (table_name)
LEFT JOIN cells USING (table_name, column_name)
