-- Every decided game from the side of each team.
-- uses: decided_games
SELECT *, scored > allowed AS won, scored::BIGINT - allowed AS margin FROM (
    SELECT *, unnest([true, false]) AS at_home,
        unnest([home_team_id, away_team_id]) AS team_id, unnest([away_team_id, home_team_id]) AS opponent_id,
        unnest([home_score, away_score]) AS scored, unnest([away_score, home_score]) AS allowed
    FROM decided_games
)
