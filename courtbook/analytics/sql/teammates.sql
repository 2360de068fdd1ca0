-- Every two players who played for one team in one game, both ways, and every player with themselves.
WITH played AS (SELECT * FROM player_statistics WHERE num_minutes > 0)
SELECT a.person_id, b.person_id AS mate FROM played AS a JOIN played AS b USING (game_id, team_id)
UNION SELECT person_id, person_id FROM played
