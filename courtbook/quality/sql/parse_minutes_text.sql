-- uses: roster_entries
WITH texts AS (
    SELECT 'game' AS origin, game ->> 'duration' AS minutes_text FROM first_documents WHERE is_complete
    UNION ALL SELECT 'team', team ->> '$.statistics.minutes' FROM document_sides
    UNION ALL SELECT 'player', entry ->> '$.statistics.minutes' FROM roster_entries
)
SELECT origin, minutes_text, n_values,
    try_cast(
        CASE len(pieces) WHEN 2 THEN pieces[1] WHEN 1 THEN regexp_extract(minutes_text, '^PT([^M]*)M', 1) END AS DOUBLE
    ) AS duration_minutes,
    CASE WHEN minutes_text SIMILAR TO '\d+(:\d+(:.*)?)?'
        THEN try_cast(printf('%s.%02d', pieces[1], coalesce(try_cast(pieces[2] AS INTEGER), 0)) AS DOUBLE)
    END AS clock_minutes
FROM (
    SELECT *, split(minutes_text, ':') AS pieces, count(*) AS n_values
    FROM texts WHERE minutes_text IS NOT NULL GROUP BY ALL
)
