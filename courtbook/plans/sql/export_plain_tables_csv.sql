-- uses: table_cells
SELECT table_name, column_name, count(cell) AS n_rows, count(nullif(content, '')) AS n_values,
    count(DISTINCT nullif(content, '')) AS n_distinct,
    if(is_text, coalesce(sum(length(content)), 0), NULL)::BIGINT AS n_chars
FROM table_cells WHERE table_name NOT IN ('teams', 'games', 'team_statistics', 'player_statistics')
GROUP BY table_name, column_name, is_text
