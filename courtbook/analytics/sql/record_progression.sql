-- uses: appearances
WITH records AS (
    SELECT measure, person_id, game_id, game_date, record_value,
        max(record_value) OVER (history RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS previous_value
    FROM appearances
        UNPIVOT (record_value FOR measure IN (points, rebounds_total, assists, steals, blocks, three_pointers_made))
    WINDOW history AS (PARTITION BY measure ORDER BY game_date)
    QUALIFY record_value = max(record_value) OVER history AND record_value IS DISTINCT FROM previous_value
)
SELECT *,
    (SELECT min(game_date) FROM records WHERE measure = own.measure AND record_value > own.record_value) AS broken_at
FROM records AS own
