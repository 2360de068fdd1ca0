-- uses: document_sides
SELECT team_id, team_id NOT IN (SELECT team_id FROM teams) AS is_new
FROM (SELECT team_id FROM teams UNION SELECT team_id FROM document_sides)
