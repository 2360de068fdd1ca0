SELECT points, rebounds_total, assists, count(*) AS approx_count, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM player_statistics WHERE num_minutes > 0 AND points + rebounds_total + assists IS NOT NULL
GROUP BY points, rebounds_total, assists
QUALIFY 500 * approx_count >= n_total
