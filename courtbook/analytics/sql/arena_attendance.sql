-- uses: dated_games
WITH seasons AS (
    SELECT arena_id, season, count(*) AS n_games, count(crowd) AS n_known,
        avg(crowd) AS mean_attendance, median(crowd::DOUBLE) AS median_attendance, avg(crowd) / seats AS fill_rate,
        if(seats IS NULL, NULL, count(*) FILTER (crowd >= seats)) AS sellouts
    FROM (SELECT *, if(attendance > 0, attendance, NULL) AS crowd FROM dated_games WHERE arena_id IS NOT NULL)
    LEFT JOIN (SELECT arena_id, max(capacity) AS seats FROM arenas WHERE capacity > 0 GROUP BY ALL) USING (arena_id)
    GROUP BY arena_id, season, seats
)
SELECT own.*, own.mean_attendance / earlier.mean_attendance AS ratio_to_previous
FROM seasons AS own LEFT JOIN seasons AS earlier ON earlier.arena_id = own.arena_id AND earlier.season = own.season - 1
