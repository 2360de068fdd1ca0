-- uses: appearances
WITH members AS (
    SELECT team_id, season, person_id, count(*) OVER (PARTITION BY team_id, season) AS n_members
    FROM appearances WHERE team_id IS NOT NULL GROUP BY team_id, season, person_id
)
SELECT a.team_id AS team_a, a.season AS season_a, b.team_id AS team_b, b.season AS season_b, count(*) AS n_shared,
    count(*) / (max(a.n_members + b.n_members) - count(*)) AS similarity
FROM members AS a JOIN members AS b USING (person_id)
WHERE [a.team_id, a.season] < [b.team_id, b.season] GROUP BY ALL HAVING similarity >= 0.5
