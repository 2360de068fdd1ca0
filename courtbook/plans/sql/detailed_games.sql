-- uses: game_teams
SELECT game_teams.*, arena_id, attendance, game_type, tournament_round FROM game_teams JOIN games USING (game_id)
