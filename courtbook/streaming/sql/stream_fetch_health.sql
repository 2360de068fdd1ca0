-- uses: fetches
SELECT time_bucket(INTERVAL 15 MINUTES, fetched_at) AS window_start, count(*) AS n_fetches,
    count(*) FILTER (attempt > 1) AS n_retries, count(*) FILTER (http_status IS NULL) AS n_timeouts,
    count(*) FILTER (http_status != 200) AS n_http_errors, count(*) FILTER (outcome = 'ok') AS n_documents,
    count(*) FILTER (outcome NOT IN ('ok', 'bad_status')) AS n_unusable, n_documents / n_fetches AS success_share
FROM fetches GROUP BY window_start
