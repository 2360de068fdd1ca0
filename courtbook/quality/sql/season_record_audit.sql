-- uses: team_results
WITH counted AS (
    SELECT *, count(*) FILTER (won) OVER so_far AS counted_wins, count(*) FILTER (NOT won) OVER so_far AS counted_losses
    FROM team_results WHERE game_type = 'Regular Season'
    WINDOW so_far AS (PARTITION BY team_id, season ORDER BY game_date, game_id)
)
SELECT team_id, game_id, season, season_wins, season_losses, counted_wins, counted_losses,
    row_number() OVER (PARTITION BY team_id, season ORDER BY game_date, game_id) = 1 AS is_first
FROM counted JOIN team_statistics USING (team_id, game_id)
WHERE season_wins != counted_wins OR season_losses != counted_losses
