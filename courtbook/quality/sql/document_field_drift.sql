-- uses: fetches
SELECT regexp_replace(substr(node.fullkey, 3), '\[\d+\]', '[]', 'g') AS json_path,
    CASE
        WHEN node.type = 'VARCHAR' THEN 'string'
        WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(node.type)
    END AS json_type,
    count(DISTINCT (game_id, run_date, attempt)) AS n_documents,
    min(run_date) AS first_run_date, max(run_date) AS last_run_date
FROM fetches, json_tree(game) AS node
WHERE node.fullkey != '$'
GROUP BY ALL
