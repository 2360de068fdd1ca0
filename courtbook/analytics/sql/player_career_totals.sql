-- uses: appearances
SELECT *, rank() OVER (ORDER BY points DESC) AS points_rank FROM (
    SELECT person_id, first_name, last_name, count(game_id) AS n_games,
        count(DISTINCT season) AS n_seasons, count(DISTINCT team_id) AS n_teams,
        coalesce(sum(COLUMNS('^(points|rebounds_total|assists)$')), 0)::BIGINT,
        min(game_date) AS first_game_date, max(game_date) AS last_game_date,
        first(game_id ORDER BY points DESC, game_date, game_id) FILTER (points IS NOT NULL) AS best_game_id
    FROM players LEFT JOIN appearances USING (person_id)
    GROUP BY person_id, first_name, last_name
)
