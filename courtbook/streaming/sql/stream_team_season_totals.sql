-- uses: appearances
SELECT * EXCLUDE (best), best[1]::INTEGER AS best_points, best[2] AS best_person_id, best[3] AS best_game_id FROM (
    SELECT season, team_id, count(*) AS n_appearances,
        coalesce(sum(COLUMNS('^(points|rebounds_total|assists)$')), 0)::BIGINT,
        first([points, person_id, game_id] ORDER BY points DESC, person_id, game_id) FILTER (points IS NOT NULL) AS best
    FROM appearances WHERE team_id IS NOT NULL GROUP BY season, team_id
)
