-- uses: appearances
SELECT season, measure, percentile, len(amounts) AS n_values,
    amounts[(percentile * len(amounts) + 99) // 100] AS approx_value
FROM (
    SELECT season, measure, list(amount ORDER BY amount) AS amounts, unnest([25, 50, 75, 90, 99]) AS percentile
    FROM appearances UNPIVOT (amount FOR measure IN (points, rebounds_total, assists, num_minutes))
    GROUP BY season, measure
)
