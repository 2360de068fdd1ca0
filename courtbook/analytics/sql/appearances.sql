-- The player lines with playing time in a dated game.
-- uses: dated_games
SELECT * FROM player_statistics JOIN dated_games USING (game_id) WHERE num_minutes > 0
