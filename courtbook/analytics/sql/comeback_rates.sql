WITH totals AS (
    SELECT game_id, win, unnest([1, 2, 3]) AS after_quarter,
        unnest([q1_points, q1_points + q2_points, q1_points + q2_points + q3_points]) AS total
    FROM (SELECT * FROM team_statistics QUALIFY count(*) OVER (PARTITION BY game_id) = 2)
), deficits AS (
    SELECT after_quarter, abs(victor.total - loser.total)::BIGINT AS deficit, count(*) AS n_games,
        count(*) FILTER (victor.total < loser.total) AS comebacks
    FROM totals AS victor JOIN totals AS loser USING (game_id, after_quarter)
    WHERE victor.win AND NOT loser.win AND victor.total != loser.total GROUP BY ALL
)
SELECT *, comebacks / n_games AS comeback_share,
    (
        SELECT sum(comebacks) / sum(n_games) FROM deficits
        WHERE after_quarter = own.after_quarter AND deficit >= own.deficit
    ) AS share_from_at_least
FROM deficits AS own
