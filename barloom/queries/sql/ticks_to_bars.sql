SELECT coin AS symbol, date_trunc('minute', traded_at) AS ts,
    first(price ORDER BY traded_at, trade_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY traded_at, trade_id) AS close,
    coalesce(sum(quantity) FILTER (isfinite(quantity)), 0) AS volume, count(*) AS trades
FROM (SELECT DISTINCT ON (trade_id) * FROM trade_ticks WHERE isfinite(price))
GROUP BY 1, 2
