-- uses: duplicate_games, player_identity_clusters
WITH stored AS (
    SELECT 'players' AS table_name, NULL::BIGINT AS old_game_id, person_id AS old_member_id FROM players
    UNION ALL SELECT 'games', game_id, NULL FROM games
    UNION ALL SELECT 'team_statistics', game_id, team_id FROM team_statistics
    UNION ALL SELECT 'player_statistics', game_id, person_id FROM player_statistics
), mapped AS (
    SELECT stored.*,
           coalesce(keep_game_id, old_game_id) AS new_game_id,
           coalesce(canonical_person_id, old_member_id) AS new_member_id,
           new_game_id IS DISTINCT FROM old_game_id OR new_member_id IS DISTINCT FROM old_member_id AS is_mapped
    FROM stored
    LEFT JOIN duplicate_games ON game_id = old_game_id
    LEFT JOIN player_identity_clusters ON person_id = if(table_name = 'team_statistics', NULL, old_member_id)
)
SELECT * EXCLUDE (is_mapped), if(row_number() OVER rivals = 1, 'moved', 'removed') AS outcome
FROM mapped
WINDOW rivals AS (PARTITION BY table_name, new_game_id, new_member_id ORDER BY is_mapped, old_game_id, old_member_id)
QUALIFY is_mapped
