-- uses: appearances
SELECT season, measure, person_id, last_name, count(*) AS n_games, sum(amount) / count(*) AS per_game,
    (rank() OVER (PARTITION BY season, measure ORDER BY sum(amount) / count(*) DESC))::INTEGER AS leader_rank
FROM appearances UNPIVOT (amount FOR measure IN (points, rebounds_total, assists, steals, blocks))
LEFT JOIN players USING (person_id)
WHERE game_type = 'Regular Season'
GROUP BY season, measure, person_id, last_name HAVING n_games >= 10
QUALIFY leader_rank <= 10
