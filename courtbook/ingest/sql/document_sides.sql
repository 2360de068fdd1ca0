-- Both teams of every complete first document.
-- uses: first_documents
SELECT run_date, game_id AS page_game_id, document_game_id AS game_id, true AS home, home_team_id AS team_id,
    home_score - away_score AS margin, json_extract(game, '$.homeTeam') AS team,
    json_extract(game, '$.postgameCharts.homeTeam.statistics') AS charts
FROM first_documents WHERE is_complete
UNION ALL
SELECT run_date, game_id, document_game_id, false, away_team_id,
    away_score - home_score, json_extract(game, '$.awayTeam'),
    json_extract(game, '$.postgameCharts.awayTeam.statistics')
FROM first_documents WHERE is_complete
