-- uses: document_sides
SELECT DISTINCT run_date, team_id FROM document_sides
