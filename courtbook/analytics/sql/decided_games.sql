-- The dated games that one of two different teams won.
-- uses: dated_games
SELECT *, home_score::BIGINT - away_score AS home_margin
FROM dated_games WHERE home_team_id != away_team_id AND home_score != away_score
