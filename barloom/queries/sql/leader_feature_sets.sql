WITH coins AS (
    SELECT DISTINCT symbol FROM aligned_panel
), strong AS (
    SELECT follower AS symbol, leader AS source, lag, corr FROM lead_lag_graph WHERE abs(corr) > 0.5
), sources AS (
    SELECT symbol, unnest([symbol, 'ZORQUSDT', 'VELJUSDT']) AS source FROM coins
    UNION
    SELECT symbol, source FROM strong
), train AS (
    SELECT * FROM aligned_panel JOIN split_times USING (ts) WHERE split = 'train' AND price NOTNULL
), shared AS (
    SELECT symbol, source, count(*) AS n_shared
    FROM sources
    JOIN train USING (symbol)
    JOIN (SELECT symbol AS source, ts FROM train) USING (source, ts)
    GROUP BY ALL
)
SELECT symbol, source,
    CASE WHEN source = symbol THEN 'self' WHEN source IN ('ZORQUSDT', 'VELJUSDT') THEN 'anchor'
        ELSE 'leader'
    END AS role,
    lag, corr, coalesce(n_shared, 0) AS n_shared
FROM sources
LEFT JOIN strong USING (symbol, source)
LEFT JOIN shared USING (symbol, source)
WHERE source IN (SELECT symbol FROM coins)
