-- uses: dated_games
WITH usable AS (
    SELECT *, field_goals_attempted - rebounds_offensive + turnovers + 0.44 * free_throws_attempted AS trips
    FROM (SELECT * FROM team_statistics QUALIFY count(*) OVER (PARTITION BY game_id) = 2)
    WHERE trips + points + field_goals_made + three_pointers_made + rebounds_defensive IS NOT NULL
)
SELECT season, own.team_id, count(*) AS n_games, sum(own.trips)::DOUBLE AS possessions,
    100 * sum(own.points) / nullif(possessions, 0) AS offensive_rating,
    100 * sum(other.points) / nullif(sum(other.trips)::DOUBLE, 0) AS defensive_rating,
    sum(own.field_goals_made + own.three_pointers_made / 2) / nullif(sum(own.field_goals_attempted), 0) AS effective_fg,
    sum(own.turnovers) / nullif(possessions, 0) AS turnover_rate,
    sum(own.rebounds_offensive) / nullif(sum(own.rebounds_offensive + other.rebounds_defensive), 0)
        AS offensive_rebound_rate,
    sum(own.free_throws_attempted) / nullif(sum(own.field_goals_attempted), 0) AS free_throw_rate
FROM usable AS own JOIN usable AS other USING (game_id) JOIN dated_games USING (game_id)
WHERE own.team_id != other.team_id GROUP BY season, own.team_id
