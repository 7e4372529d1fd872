SELECT symbol, count(*) AS n_rows, count(*) - count(ts) AS null_times,
    count(DISTINCT ts) AS n_times,
    count(DISTINCT ts) FILTER (copies > 1) AS repeated_times,
    count(DISTINCT ts) FILTER (prices > 1) AS conflicting_times,
    min(ts) AS first_ts, max(ts) AS last_ts,
    symbol IS NOT NULL AND count(DISTINCT ts) = count(*) AS usable
FROM (
    SELECT *, count(*) OVER bar AS copies, count(DISTINCT open) OVER bar AS prices
    FROM parsed_bars
    WINDOW bar AS (PARTITION BY symbol, ts)
)
GROUP BY symbol
